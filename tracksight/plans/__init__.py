"""Jobs: extract-load, transform, full and incremental refreshes, monitoring."""
