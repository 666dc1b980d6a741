"""Data sources and sinks: exports, lake zones, stored tables and scratch space."""
