"""Split batches of texts into dictionary-encoded words for operators that count words within a task."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate amount of text a task processes at a time, regardless of Spark's batch size.
CHUNK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: each occurrence's index in ``vocabulary`` and its source row, in text order."""

    vocabulary: pa.StringArray
    numbers: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array, alphabet: str) -> TokenizedTexts:
    """Lowercase A-Z, then split non-null texts into runs of ``alphabet`` and non-ASCII characters."""
    lowercase_table = bytes.maketrans(
        string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
    )
    table = bytes(
        byte if byte >= 128 or chr(byte) in alphabet else ord(" ")
        for byte in lowercase_table
    )
    normalized = pa.array(
        [text.translate(table).strip() or None for text in to_utf8_bytes(texts)],
        pa.binary(),
    )
    word_lists = pc.ascii_split_whitespace(normalized.view(pa.string()))
    words = word_lists.flatten().dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy().astype(np.int64),
        pc.list_parent_indices(word_lists).to_numpy(),
    )


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def iter_chunks(texts: pa.Array, size: int | None = None) -> Iterator[slice]:
    """Yield row slices that split ``texts`` into chunks of about ``size`` bytes (default ``CHUNK_BYTES``)."""
    end_offsets = pc.binary_length(texts).to_numpy().cumsum(dtype=np.int64)
    starts = np.unique(end_offsets // (size or CHUNK_BYTES), return_index=True)[
        1
    ].tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))
