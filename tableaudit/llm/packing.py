"""Pack documents into few training sequences, splitting only documents that exceed the sequence length.

The packing plan only needs a histogram of piece lengths, so the whole corpus is solved as one bin-packing problem,
with no waste at shard boundaries. Spark builds the histogram, then ranks each piece among those of the same length.
The plan maps (length, rank) to (sequence, offset). Skewed lengths are salted into slices and ranked in parallel.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.llm.bin_packing import plan_packing
from tableaudit.llm.sizing import rows_per_task
from tableaudit.llm.tokens import token_pieces
from tableaudit.operators.skew import lookup_join
from tableaudit.sources.frames import create_literal_df, get_unused_column_name
from tableaudit.sources.workspace import materialize

SEQUENCE_TOKENS = 4_096
END_ID = 1
SLICE_PIECES = 1_000_000


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = END_ID,
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenize ``documents`` with ``token_pieces`` and pack the pieces into sequences of at most ``capacity`` tokens.

    Each output row has a ``sequence_id``, the token ``ids`` as bytes, and an ordered array of ``spans`` with each
    piece's ``offset``, ``length``, ``doc_id`` and ``start`` in its document. With ``specials_as_text``, special tokens
    that appear in a text are encoded as plain text, so they cannot be mistaken for the end of a document.

    Null or empty text becomes the single token ``eos_token_id``. Long texts are split into pieces, never truncated.
    Rows with a null id are packed as usual, and rows are not deduplicated. Only ``doc_id`` and ``text`` are read, and
    empty input returns no rows. See ``assign_pieces_to_sequences`` for tie-breaking.
    """
    assigned_df = assign_pieces_to_sequences(
        token_pieces(
            documents, tokenizer_path, capacity, eos_token_id, specials_as_text
        ),
        capacity,
    )
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    spans = F.transform("parts", lambda part: part.dropFields("ids"))
    sequences_df = assigned_df.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences_df.select("sequence_id", ids.alias("ids"), spans.alias("spans"))


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id``, consecutive from 0, and an ``offset`` within that sequence.

    Only ``length`` is read; a value that is null or outside 1 to ``capacity`` raises ``ValueError``. Sequences are
    filled contiguously from offset 0. Ties in length are broken arbitrarily, but the order is stable when the result
    is recomputed. The two new columns overwrite any with the same names, and all other columns are preserved.
    """
    spark = pieces.sparkSession
    row_col, num_slices_col, slice_col, rank_offset_col = (
        get_unused_column_name(pieces, name)
        for name in ("row", "slices", "slice", "ahead")
    )
    # The row id distinguishes duplicate rows. Materializing it keeps it stable across task retries.
    materialized_df = materialize(
        pieces.withColumn(row_col, F.monotonically_increasing_id()), "token-pieces"
    )
    counts = _count_by_length(materialized_df, capacity)
    plan = plan_packing(counts)

    slices_per_length = -(
        -counts // rows_per_task(spark, int(counts.sum()), SLICE_PIECES)
    )
    num_slices_df = create_literal_df(
        spark,
        enumerate(slices_per_length.tolist()),
        f"length long, {num_slices_col} long",
    )
    slice_id = F.pmod(F.xxhash64(row_col), num_slices_col) * len(counts) + F.col(
        "length"
    )
    sliced_df = materialized_df.join(F.broadcast(num_slices_df), "length").withColumn(
        slice_col, slice_id
    )
    preceding_slices = (
        Window.partitionBy("length")
        .orderBy(slice_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_sizes_df = sliced_df.groupBy("length", slice_col).count()
    rank_offsets_df = materialize(
        slice_sizes_df.select(
            slice_col,
            F.zeroifnull(F.sum("count").over(preceding_slices)).alias(rank_offset_col),
        ),
        "slices",
    )

    @F.arrow_udf("sequence_id long, offset long")
    def locate(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            plan.locate(lengths.to_numpy(), ranks.to_numpy()), ["sequence_id", "offset"]
        )

    rank = (
        F.col(rank_offset_col)
        + F.row_number().over(Window.partitionBy(slice_col).orderBy(row_col))
        - 1
    )
    assigned_df = lookup_join(sliced_df, rank_offsets_df, slice_col).withColumn(
        row_col, locate("length", rank)
    )
    input_cols = [f"`{name.replace('`', '``')}`" for name in pieces.columns]
    assignment_cols = {name: F.col(row_col)[name] for name in ("sequence_id", "offset")}
    return (
        assigned_df.select(*input_cols, row_col)
        .withColumns(assignment_cols)
        .drop(row_col)
    )


def _count_by_length(pieces: DataFrame, capacity: int) -> np.ndarray:
    """Count the pieces of each length from 0 to ``capacity``."""
    counts = dict(
        pieces.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    return np.array([counts.get(length, 0) for length in range(capacity + 1)], np.int64)
