"""Checks that ids are contiguous and increase over time, as the "recent sets" logic assumes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.functions.bitmaps import (
    bits_below,
    highest_bit,
    word_base,
    bitmap_word_agg,
)
from tableaudit.operators.ordered import aggregate_preceding_rows
from tableaudit.periods import SECONDS_PER_DAY


def find_id_gaps(ids: DataFrame, by: str = "table_name") -> DataFrame:
    """Find the contiguous ranges of missing ids between each group's minimum and maximum ``id``.

    Ids are packed into bitmap words before the shuffle. A gap ends just before each run of set bits and
    starts after the previous id, which is either in the same word or the highest id of all preceding words.
    """
    base = F.col("base")
    word = F.col("word")
    bit = F.col("bit")
    words = ids.groupBy(by, word_base(F.col("id")).alias("base")).agg(
        bitmap_word_agg(F.col("id")).alias("word")
    )
    words = aggregate_preceding_rows(
        words.withColumn("last_id", base + highest_bit(word)),
        "base",
        F.max,
        {"before": "last_id"},
        [by],
    )

    run_starts = word.bitwiseAND(F.bitwise_not(F.shiftleft(word, 1)))
    previous_id = F.coalesce(base + highest_bit(bits_below(word, bit)), "before")
    return (
        words.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), highest_bit(run_starts)))
        )
        .filter(F.getbit(run_starts, bit) == 1)
        .select(
            by,
            (previous_id + 1).alias("gap_start"),
            F.try_subtract(base + bit, F.lit(1)).alias("gap_end"),
        )
        .withColumn("n_missing", F.col("gap_end") - F.col("gap_start") + 1)
        .filter(F.col("n_missing") > 0)
    )


def find_late_rows(
    events: DataFrame, tolerance_seconds: int = SECONDS_PER_DAY, by: str = "table_name"
) -> DataFrame:
    """Find rows whose ``event_time`` lags that of a row with a lower ``id`` by more than ``tolerance_seconds``."""
    with_running_max = aggregate_preceding_rows(
        events, "id", F.max, {"newest_before": "event_time"}, by=[by]
    )
    with_lag = with_running_max.withColumn(
        "lag_seconds", F.col("newest_before") - F.col("event_time")
    )
    return with_lag.filter(F.col("lag_seconds") > tolerance_seconds)
