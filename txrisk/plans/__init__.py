"""Batch jobs over a folder of input tables: features, selection, models, ingest, monitoring."""
