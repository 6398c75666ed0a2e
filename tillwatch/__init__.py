"""Compliance and cash-operations analytics for cryptocurrency kiosks, on Apache Spark."""

__version__ = "0.1.0"
