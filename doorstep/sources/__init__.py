"""Data sources and sinks: input files, published tables and relational databases."""
