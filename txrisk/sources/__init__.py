"""Sources and sinks: table reads, landed files, listings, ingest, exports, topics."""
