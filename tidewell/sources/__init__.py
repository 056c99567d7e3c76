"""Readers for raw input data, and the transformations that convert each source into time series records."""
