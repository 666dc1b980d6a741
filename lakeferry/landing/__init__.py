"""Ingest files that upstream systems land in the lake, stored as one binary row per upload."""
