"""Reports on added, updated, removed and observed records."""
