"""Spark jobs that turn scraped marketplace pages into clean, tracked listing tables."""

__version__ = "0.1.0"
