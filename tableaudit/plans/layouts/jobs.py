"""Named jobs that run on partitioned, bucketed or sorted copies of a store.

Each job first writes a copy in the required layout to ``out_dir``. The write is skipped if ``data_dir`` already has
that layout and no ``out_dir`` is given.
"""

import calendar
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tableaudit.periods import MonthOfYear, Period
from tableaudit.plans.defaults import SAMPLE_DAY, SAMPLE_SET_ID
from tableaudit.plans.layouts.arranging import write_layout
from tableaudit.plans.layouts.reports import (
    count_rows_by_outcome,
    fetch_set_rows,
    compute_monthly_selection_stats,
)
from tableaudit.sources.frames import create_literal_df
from tableaudit.sources.layouts import BY_ID, BY_MONTH, BY_SET
from tableaudit.sources.tables import Tables, load_tables
from tableaudit.sources.versions import get_latest_version
from tableaudit.sources.workspace import new_scratch_path


def month_partitioned_store(
    spark: SparkSession,
    data_dir: str,
    month: date = date(2019, 7, 1),
    month_of_any_year: int = 8,
    out_dir: str | None = None,
) -> DataFrame:
    """Partition the timestamped tables by month and count their rows without a data scan.

    Counts cover all months, a single month, and one calendar month across all years.
    """
    selections = {
        "all": None,
        f"{calendar.month_name[month.month]}_{month.year}".lower(): Period.month(month),
        f"any_{calendar.month_name[month_of_any_year]}".lower(): MonthOfYear(
            month_of_any_year
        ),
    }
    return compute_monthly_selection_stats(
        _copy_to_layout(spark, data_dir, BY_MONTH, out_dir), selections
    )


def set_keyed_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write sets, child rows and link rows bucketed by set id, and count rows by outcome without reshuffling them."""
    return count_rows_by_outcome(_copy_to_layout(spark, data_dir, BY_SET, out_dir))


def set_rows_fetch(
    spark: SparkSession,
    data_dir: str,
    live_ids: Sequence[int] | None = None,
    archive_ids: Sequence[int] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write sets, child rows and link rows sorted by set id, and fetch all rows for the given ids from that copy.

    If no ids are given, use a sample id and the sets first seen on a sample day.
    """
    tables = _copy_to_layout(spark, data_dir, BY_ID, out_dir)
    if live_ids is not None or archive_ids is not None:
        return fetch_set_rows(tables, live_ids or [], archive_ids or [])
    day = Period.day(SAMPLE_DAY)
    live_ids_df, archive_ids_df = (
        tables.during(name, "first_seen", day).select("id")
        for name in tables.spec.set_tables
    )
    return fetch_set_rows(
        tables,
        live_ids_df.union(create_literal_df(spark, [(SAMPLE_SET_ID,)], "id long")),
        archive_ids_df,
    )


def _copy_to_layout(
    spark: SparkSession, data_dir: str, layout: str, out_dir: str | None
) -> Tables:
    tables = load_tables(spark, data_dir)
    version = get_latest_version(spark, data_dir)
    if version and version.label.startswith(layout) and not out_dir:
        return tables
    return write_layout(
        tables,
        layout,
        out_dir or new_scratch_path(spark, layout),
        with_other_tables=False,
    )
