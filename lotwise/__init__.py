"""Parking analytics on Spark: feed ingestion, reporting and utilisation modelling."""

__version__ = "0.1.0"
