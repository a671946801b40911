"""Data transfer jobs: imports, exports, loads and merges."""
