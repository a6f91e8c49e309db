"""Readers for the input tables and for CSV and JSON files."""
