"""Doorstep: a delivery data warehouse on Spark, from the raw order feed to marts and models."""

__version__ = "0.1.0"
