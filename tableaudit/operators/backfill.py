"""Backfill the archive ids that link rows should have received when their set was archived."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.operators.keys import sparse_lookup_join
from tableaudit.operators.skew import skew_join
from tableaudit.sources.workspace import materialize

FILLED = "FILLED"
AMBIGUOUS = "AMBIGUOUS"
UNKNOWN = "UNKNOWN"


def get_distinct_id_pairs(links: DataFrame) -> DataFrame:
    """Return the distinct ``(set_id, exp_set_id)`` pairs with a non-null ``set_id``; ``exp_set_id`` may be null."""
    return links.dropna(subset="set_id").select("set_id", "exp_set_id").distinct()


def plan_archive_id_backfill(
    live: DataFrame, archive: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the ``action`` and fill value (``filling``) for each non-live ``set_id`` with missing archive ids.

    A set id *matches* the archived sets that any of its link rows reference. If the match is one-to-one, its rows
    are FILLED with that archive id. They are UNKNOWN if there is no match, and AMBIGUOUS otherwise. ``links`` is first
    deduplicated by ``get_distinct_id_pairs``, so a set with very many link rows costs no more than a set with one.
    """
    id_pairs = materialize(get_distinct_id_pairs(links), "link-ties")
    archive_ids = archive.select(F.col("id").alias("exp_set_id"))
    matches = materialize(
        skew_join(id_pairs.dropna(), archive_ids, "exp_set_id"), "archive-id-claims"
    )
    match_counts = matches.groupBy("exp_set_id").agg(
        F.min("set_id").alias("set_id"), F.count("*").alias("n_claimants")
    )
    combined = id_pairs.filter(F.col("exp_set_id").isNull()).withColumn(
        "has_gap", F.lit(True)
    )
    for df in (
        matches,
        match_counts.filter(F.col("n_claimants") == 1).select(
            "set_id", F.col("exp_set_id").alias("undisputed")
        ),
        live.select(F.col("id").alias("set_id"), F.lit(True).alias("is_live")),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)

    n_matches = F.count("exp_set_id")
    fill_value = F.when(n_matches == 1, F.max("undisputed"))
    action = (
        F.when(n_matches == 0, UNKNOWN)
        .when(fill_value.isNull(), AMBIGUOUS)
        .otherwise(FILLED)
    )
    needs_backfill = (F.count("has_gap") > 0) & (F.count("is_live") == 0)
    actions = combined.groupBy("set_id").agg(
        F.when(needs_backfill, action).alias("action"), fill_value.alias("filling")
    )
    return actions.dropna(subset="action")


def apply_backfill_actions(
    links: DataFrame, actions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply a stored ``plan_archive_id_backfill`` result; return the full link table and the rows with an ``action``.

    Only the rows that lack an archive id are joined. Most belong to live sets, which have no action.
    """
    is_missing_archive_id = F.col("exp_set_id").isNull() & F.col("set_id").isNotNull()
    with_actions = sparse_lookup_join(
        links.filter(is_missing_archive_id), actions, "set_id"
    ).withColumn("exp_set_id", F.col("filling"))
    backfilled = links.filter(~is_missing_archive_id).unionByName(
        with_actions.select(links.columns)
    )
    return backfilled, with_actions.dropna(subset="action").select(
        "id", "set_id", "seen", "action", "exp_set_id"
    )
