"""Reports that the storage layouts are optimized for. The layout affects their cost, but not their results."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.functions.epochs import month_column, epoch_to_month
from tableaudit.operators.integrity import summarize_set_ids
from tableaudit.periods import Span
from tableaudit.sources.footers import aggregate_from_footers
from tableaudit.sources.frames import tag_with_table_name, union_all
from tableaudit.sources.layouts import UNKEYED, get_time_columns
from tableaudit.sources.schemas import INT, LONG, TEXT, table_schema
from tableaudit.sources.tables import Tables
from tableaudit.spec import Side

FETCHED_ROWS_SCHEMA = table_schema(
    side=TEXT,
    set_id=LONG,
    table_name=TEXT,
    row_id=LONG,
    zone_id=LONG,
    rr_type=INT,
    first_seen=LONG,
    last_seen=LONG,
    rdata=TEXT,
    seen=LONG,
)

Ids = DataFrame | Collection[int]


def compute_monthly_selection_stats(
    tables: Tables, selections: Mapping[str, Span | None]
) -> DataFrame:
    """Run ``compute_monthly_source_stats`` for each named ``selection`` and each source with a time column.

    The result covers the non-empty UTC months that overlap each selection. In a ``by-month`` store, the statistics
    are read from the Parquet footers of those months' files.
    """

    def compute_source_stats(source: str) -> DataFrame:
        dfs = (
            compute_monthly_source_stats(tables, source, span).select(F.lit(name), "*")
            for name, span in selections.items()
        )
        return union_all(df.toDF("selection", *df.columns[1:]) for df in dfs)

    return union_all(
        aggregate_from_footers(tables.spark, partial(compute_source_stats, source))
        for source in get_time_columns(tables.spec)
    )


def compute_monthly_source_stats(
    tables: Tables, source: str, span: Span | None = None
) -> DataFrame:
    """Compute a source's row count, id count and id range per ``month``, plus the link table's archive id count.

    Without ``span``, all months are included and rows with no timestamp are grouped under a null month.
    """
    time_col = get_time_columns(tables.spec)[source]
    df = tables.open(source)
    month_col = month_column(time_col)
    with_month_df = (
        df
        if month_col in df.columns
        else df.withColumn(month_col, epoch_to_month(time_col))
    )
    n_linked = (
        F.count("exp_set_id")
        if source == tables.spec.link
        else F.lit(None).cast("long")
    )
    by_month = (
        with_month_df.filter(span.touches(month_col)) if span else with_month_df
    ).groupBy(month_col)
    stats_df = by_month.agg(
        F.count("*"), F.count("id"), F.min("id"), F.max("id"), n_linked
    )
    return tag_with_table_name(
        stats_df.toDF("month", "n_rows", "n_ids", "min_id", "max_id", "n_linked"),
        source,
    )


def count_rows_by_outcome(tables: Tables) -> DataFrame:
    """Count set ids and their payload, signature and link rows by set table, ``outcome`` and ``linked``.

    An id is included if it appears in any of its side's tables.
    """

    def summarize_shard(shard: Tables, is_single_id: bool = False) -> DataFrame:
        def summarize_side(side: Side) -> DataFrame:
            sightings_df = shard.links_of(side).select(
                F.col(shard.spec.link_column(side)).alias("id")
            )
            return summarize_set_ids(
                shard[side.sets],
                shard.stacked(side.children, "set_id"),
                sightings_df,
                side,
                is_single_id,
            )

        return shard.per_side(summarize_side)

    summary_df = tables.per_share(summarize_shard)
    if UNKEYED in tables.shares:
        summary_df = summary_df.unionByName(
            summarize_shard(tables.share(UNKEYED), is_single_id=True)
        )
    totals = (
        F.sum(name).alias(name) for name in ("n_payload", "n_signatures", "n_links")
    )
    return summary_df.groupBy("table_name", "outcome", "linked").agg(
        F.count("*").alias("n_ids"), *totals
    )


def fetch_set_rows(tables: Tables, live_ids: Ids, archive_ids: Ids) -> DataFrame:
    """Return all set, child and link rows for the given ids, using ``FETCHED_ROWS_SCHEMA``.

    Ids can be passed as lists or single-column DataFrames. Duplicate and unmatched ids are ignored.
    """
    spec, dfs = tables.spec, []
    for side_name, side, ids in (
        ("live", spec.live, live_ids),
        ("archive", spec.archive, archive_ids),
    ):
        key_set = tables.set_ids(ids)
        for df, key_col in (
            (tables.stacked([side.sets]), "id"),
            (tables.stacked(side.children), "set_id"),
            (
                tag_with_table_name(tables.links_of(side), spec.link),
                spec.link_column(side),
            ),
        ):
            id_columns = {
                "side": F.lit(side_name),
                "set_id": F.col(key_col),
                "row_id": F.col("id"),
            }
            dfs.append(
                key_set.select(df, key_col)
                .withColumns(id_columns)
                .to(FETCHED_ROWS_SCHEMA)
            )
    return union_all(dfs)
