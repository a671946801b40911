"""One-to-many joins between sets and their payload, signature or link rows."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.operators.skew import HotKeys, find_hot_keys_per_input, skew_join
from tableaudit.spec import Side

# The payload-signature join is many-to-many, so both sides use smaller slices than in a many-to-one join.
ROWS_PER_GRID_SLICE = 2_000


def join_payload(
    sets: DataFrame, payload: DataFrame, side: Side, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Join each set to its rows in the routed payload table, renaming the ids to ``set_id`` and ``payload_id``."""
    set_rows = sets.withColumnRenamed("id", "set_id")
    payload_rows = payload.withColumnRenamed("id", "payload_id")
    return skew_join(payload_rows, set_rows, "set_id", left_hot=hot_keys).filter(
        _is_routed(side)
    )


def _is_routed(side: Side) -> Column:
    # Use a disjunction instead of an equality so that ``set_id`` remains the only join key and the
    # signature join can reuse the partitioning.
    conditions = (
        (F.col("table_name") == table) & F.col("rr_type").isin(*types)
        for table, types in side.payloads.items()
    )
    return reduce(or_, conditions)


def join_payload_and_signatures(
    sets: DataFrame,
    payload: DataFrame,
    signatures: DataFrame,
    side: Side,
    hot_keys: Sequence[HotKeys] | None = None,
) -> DataFrame:
    """Join each ``join_payload`` row to every signature of its set, identified by ``signature_id``.

    ``hot_keys`` optionally supplies the precomputed ``find_hot_set_keys`` result for the payload and signatures.
    """
    payload_hot_keys, signature_hot_keys = hot_keys or find_hot_set_keys(
        [payload, signatures]
    )
    sets_with_payload = join_payload(sets, payload, side, payload_hot_keys)
    signature_ids = signatures.select("set_id", F.col("id").alias("signature_id"))
    return skew_join(
        sets_with_payload,
        signature_ids,
        "set_id",
        left_hot=payload_hot_keys,
        right_hot=signature_hot_keys,
    )


def find_hot_set_keys(children: Sequence[DataFrame]) -> list[HotKeys]:
    """Find each child table's skewed set ids for ``join_payload_and_signatures``, using a single query."""
    return find_hot_keys_per_input(children, "set_id", ROWS_PER_GRID_SLICE)


def join_links(archive: DataFrame, links: DataFrame) -> DataFrame:
    """Join link rows to the archived sets they reference, renaming the ids to ``link_id`` and ``exp_set_id``."""
    archive_links = links.filter(F.col("exp_set_id").isNotNull()).withColumnRenamed(
        "id", "link_id"
    )
    return skew_join(
        archive_links, archive.withColumnRenamed("id", "exp_set_id"), "exp_set_id"
    )
