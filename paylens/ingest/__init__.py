"""Ingest raw JSON files into typed fact and dimension tables."""
