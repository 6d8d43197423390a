"""Business rules for the catalogue, implemented as DataFrame transformations."""
