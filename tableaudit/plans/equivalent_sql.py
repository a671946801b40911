"""Reference SQL queries for validating job results."""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_equivalent_sql(job: Callable) -> str | None:
    """Return the DuckDB SQL equivalent of ``job`` with default settings, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
