"""Streaming monitors that process rows incrementally and persist their results to tables.

None of them uses a watermark: rows can arrive weeks late, and an audit must not drop late data.
"""
