"""Distributed prefix scans that avoid sorting a whole table, or a skewed group, in a single task.

Rows are split into blocks by the high bits of their position. Each block is scanned independently, seeded
with one extra row that aggregates all preceding blocks and comes from a recursive scan of the block totals.
Block assignment depends only on the values, so results are deterministic across task retries.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BITS = 16
ID_BITS = 64
EPOCH_BITS = 32


def aggregate_preceding_rows(
    df: DataFrame,
    order_col: str,
    agg_func: Callable[[str], Column],
    output_cols: Mapping[str, str],
    by: Sequence[str] = (),
    bits: int = ID_BITS,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group; null for the group's first row.

    Args:
        order_col: The integer column to order by. Must be non-null and unique within each group.
        agg_func: An aggregate that can be reapplied to its partial results: ``F.sum``, ``F.max`` or ``F.min``.
        output_cols: Maps each output column name to the source column to aggregate.
        by: The grouping columns; nulls form their own group.
        bits: The bit width of ``order_col``. Within that width, no window partition exceeds 65,537 rows.
            Wider values still produce correct results.
    """
    staged = df.withColumns(
        {name: F.col(source) for name, source in output_cols.items()}
    )
    return _exclusive_prefix_scan(
        staged, order_col, agg_func, list(output_cols), list(by), bits
    )


def _exclusive_prefix_scan(
    df: DataFrame,
    order_col: str,
    agg_func: Callable[[str], Column],
    columns: list[str],
    by: list[str],
    bits: int,
) -> DataFrame:
    """Replace each of ``columns`` with its aggregate over the preceding rows of the group."""
    if bits <= BLOCK_BITS:
        group_window = Window.partitionBy(*by).orderBy(F.asc_nulls_first(order_col))
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {column: agg_func(column).over(preceding_window) for column in columns}
        )

    block_col = f"_block_{bits}"
    with_block = df.withColumn(block_col, F.shiftright(order_col, BLOCK_BITS))
    block_totals = with_block.groupBy(*by, block_col).agg(
        *(agg_func(column).alias(column) for column in columns)
    )
    # Seed rows have a null ``order_col``, so they sort first in their block and are filtered out after the scan.
    seed_rows = _exclusive_prefix_scan(
        block_totals, block_col, agg_func, columns, by, bits - BLOCK_BITS
    )
    seeded = with_block.unionByName(seed_rows, allowMissingColumns=True)
    scanned = _exclusive_prefix_scan(
        seeded, order_col, agg_func, columns, [*by, block_col], BLOCK_BITS
    )
    return scanned.filter(F.col(order_col).isNotNull()).drop(block_col)
