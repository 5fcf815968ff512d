"""Multi-stage pipelines: the nightly batch, mart refreshes and database builds."""
