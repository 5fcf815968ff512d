"""Data quality checks that validate feeds, normalised tables and marts against the data model."""
