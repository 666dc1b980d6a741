"""The migration pipeline: ingest, transform, load, build the wide table and reconcile."""
