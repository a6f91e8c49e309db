"""Spark ML models trained on listings."""
