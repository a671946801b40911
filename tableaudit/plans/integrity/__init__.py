"""Referential integrity reports for sets, child rows and link rows."""
