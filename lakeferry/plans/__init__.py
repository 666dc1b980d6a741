"""Declarative migration plans: the schema and validation rules for each table."""
