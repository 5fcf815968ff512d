"""DataFrame operations that Spark lacks, designed to avoid processing a hot key in one task."""
