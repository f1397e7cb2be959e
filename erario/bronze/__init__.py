"""Bronze layer: ingest downloaded CSV, ZIP and JSON files as string rows tracked by a manifest."""
