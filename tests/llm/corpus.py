"""Helpers for building small test corpora. All text is synthetic."""

import random
import string
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_random_text(
    seed: object, n_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate ``n_words`` random words, deterministically for a given ``seed``."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def ascii_lower(text: str) -> str:
    """Lowercase only the ASCII letters A-Z in ``text``."""
    return text.encode().lower().decode()


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = None,
    source: str | None = None,
) -> tuple:
    """Build a row matching ``DOCUMENT_SCHEMA``."""
    return doc_id, text, lang, source, None if text is None else len(text)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns and two with edge-case names to ``df``, each with its own name as its value."""
    return df.withColumns(
        {name: F.lit(name) for name in (*names, "_left_slice", "dotted.name")}
    )


def write_table(df: DataFrame, data_dir: Path, name: str) -> str:
    """Write ``df`` as a Parquet table in ``data_dir`` and return the directory path."""
    pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)
