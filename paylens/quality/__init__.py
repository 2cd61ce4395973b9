"""Warehouse data quality checks: the quality gate, declared constraints and reconciliations."""
