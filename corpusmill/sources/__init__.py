"""Stage-table scans, writes and committed batches."""
