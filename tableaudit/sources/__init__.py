"""Readers and writers for monitored tables, databases, text files and job-managed tables."""
