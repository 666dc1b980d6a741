"""Structured Streaming jobs for the migration's loads, transforms and quality gates."""
