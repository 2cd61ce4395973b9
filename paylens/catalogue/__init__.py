"""Sixty predefined business queries, each returning a sorted, report-ready DataFrame."""
