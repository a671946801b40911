"""Reports on the audit run history in the row count ledger."""
