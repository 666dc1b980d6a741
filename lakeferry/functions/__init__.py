"""Scalar expression builders. Each takes and returns Spark SQL strings for use in specs."""
