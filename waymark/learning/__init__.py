"""Machine learning models trained on the feeds and the catalog."""
