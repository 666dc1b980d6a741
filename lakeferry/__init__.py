"""Spark jobs that migrate legacy exports to a warehouse and verify that no data was lost."""

__version__ = "0.1.0"
