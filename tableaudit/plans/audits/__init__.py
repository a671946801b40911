"""Daily and monthly audit jobs."""
