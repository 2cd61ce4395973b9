"""Reusable DataFrame operators for aggregations, rankings, medians and time series."""
