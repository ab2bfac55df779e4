"""Table scans, validated ingest and snapshot sinks."""
