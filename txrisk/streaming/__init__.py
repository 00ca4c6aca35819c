"""Structured Streaming jobs: stream scoring, landed-file ingest, request monitoring."""
