"""Track per-set changes between two imports, since net row counts only show that something is missing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.operators.keys import KeySet
from tableaudit.sources.workspace import materialize
from tableaudit.spec import DNS_STORE, AuditSpec

ADDED = "ADDED"
CHANGED = "CHANGED"
ARCHIVED = "ARCHIVED"
LOST = "LOST"
# Columns that stay the same when a set is archived under a new id.
NATURAL_KEY = ["zone_id", "rr_type", "first_seen"]


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str = "id") -> DataFrame:
    """Return the rows that differ between two snapshots of a keyed table, with ``change``: ADDED, CHANGED or LOST.

    Values come from the old row if it exists. ``changed_columns`` lists the columns that differ, using null-safe
    comparison.
    """
    value_cols = [name for name in old_df.columns if name != key]
    before, after = F.col("before"), F.col("after")
    joined = old_df.select(key, F.struct(value_cols).alias("before")).join(
        new_df.select(key, F.struct(value_cols).alias("after")), key, "full"
    )
    change = (
        F.when(before.isNull(), ADDED).when(after.isNull(), LOST).otherwise(CHANGED)
    )
    changed_cols = F.concat_ws(
        ",",
        *(F.when(~before[name].eqNullSafe(after[name]), name) for name in value_cols),
    )
    return joined.filter(~before.eqNullSafe(after)).select(
        key,
        change.alias("change"),
        *(F.coalesce(before, after)[name].alias(name) for name in value_cols),
        F.when(change == CHANGED, changed_cols).alias("changed_columns"),
    )


def add_archive_successors(
    diff_df: DataFrame, links: DataFrame, spec: AuditSpec = DNS_STORE
) -> DataFrame:
    """Reclassify archived live sets from LOST to ARCHIVED in the ``diff_snapshots`` output of both set tables.

    A set's successor, ``exp_set_id``, is the lowest id among the added archive rows linked to it, falling back to
    those that match on ``NATURAL_KEY``. Link rows for older archive rows are filtered out at scan time.
    """
    table = F.col("table_name")
    change = F.col("change")
    lost_sets = diff_df.filter((table == spec.live.sets) & (change == LOST))
    newly_archived = diff_df.filter(
        (table == spec.archive.sets) & (change == ADDED)
    ).withColumnRenamed("id", "exp_set_id")

    new_archive_keys = KeySet.of(
        links.sparkSession, newly_archived.select("exp_set_id")
    )
    link_pairs = new_archive_keys.narrow(links, "exp_set_id").select(
        F.col("set_id").alias("id"), "exp_set_id"
    )
    by_link = (
        link_pairs.distinct()
        .join(newly_archived, "exp_set_id", "left_semi")
        .groupBy("id")
    )
    by_natural_key = newly_archived.groupBy(NATURAL_KEY).agg(
        F.min("exp_set_id").alias("alike")
    )
    successors = (
        lost_sets.join(by_link.agg(F.min("exp_set_id").alias("linked")), "id")
        .unionByName(
            lost_sets.join(by_natural_key, NATURAL_KEY), allowMissingColumns=True
        )
        .groupBy("table_name", "id")
        .agg(F.coalesce(F.min("linked"), F.min("alike")).alias("exp_set_id"))
    )
    with_successors = diff_df.join(
        materialize(successors, "successors"), ["table_name", "id"], "left"
    )
    return with_successors.withColumn(
        "change", F.when(F.col("exp_set_id").isNull(), change).otherwise(ARCHIVED)
    )
