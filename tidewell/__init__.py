"""Tidewell: a PySpark data lake for economic and market time series."""

__version__ = "0.1.0"
