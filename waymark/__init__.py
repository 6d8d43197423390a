"""Waymark: Spark jobs that turn messy tourism feeds into a clean, privacy-aware catalogue."""

__version__ = "0.1.0"
