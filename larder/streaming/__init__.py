"""Incremental processing that survives stops: file-stream ingestion with
Structured Streaming, release-by-release merges and partial refreshes."""
