"""Load incoming feed files into typed staging tables and quarantine invalid rows."""
