"""Named jobs for individual zones and the zone hierarchy."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableaudit.functions.epochs import UTC_ZONE
from tableaudit.operators import health, zones
from tableaudit.operators.filters import decode_epochs
from tableaudit.operators.integrity import MISSING_PAYLOAD, classify_sets
from tableaudit.operators.volume import TOLERANCE, check_zone_volumes, months_needed
from tableaudit.periods import Period, to_local_date
from tableaudit.plans.defaults import AUDIT_MONTH, AUDIT_TIME, HISTORY_PERIOD
from tableaudit.plans.integrity.jobs import period_integrity_check
from tableaudit.plans.transfers.database_import import describe_tables
from tableaudit.plans.transfers.extracts import extract_zones
from tableaudit.sources.tables import load_tables
from tableaudit.sources.workspace import new_scratch_path


def zone_month_counts(
    spark: SparkSession, data_dir: str, time_zone: str = UTC_ZONE
) -> DataFrame:
    """Count new live sets per zone and month, and include the earliest timestamp in each group."""
    counts_df = zones.count_by_key_and_month(
        load_tables(spark, data_dir).live, time_zone=time_zone
    )
    return decode_epochs(counts_df, ["earliest"])


def zone_average_band_check(
    spark: SparkSession,
    data_dir: str,
    period: Period = HISTORY_PERIOD,
    lowest: float = zones.EXPECTED_BAND[0],
    highest: float = zones.EXPECTED_BAND[1],
) -> DataFrame:
    """Check that each month's average number of new live sets per zone is within the expected band."""
    live_df = load_tables(spark, data_dir).around(period.whole_months()).live
    return zones.check_avg_band(live_df, period, (lowest, highest))


def zone_band_calibration(
    spark: SparkSession, data_dir: str, time_zone: str = UTC_ZONE
) -> DataFrame:
    """Compute each month's typical count of new sets per zone, excluding outliers, to recalibrate the expected band."""
    return zones.calibrate_band(load_tables(spark, data_dir).live, time_zone=time_zone)


def top_zones_per_month(
    spark: SparkSession, data_dir: str, k: int = 10, time_zone: str = UTC_ZONE
) -> DataFrame:
    """Return each month's top ``k`` zones by new sets, with their share of the total and previous month's count."""
    return zones.get_top_zones(load_tables(spark, data_dir).sets, k, time_zone)


def zone_volume_check(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AUDIT_TIME,
    tolerance: int = TOLERANCE,
    time_zone: str = UTC_ZONE,
) -> DataFrame:
    """Run the monthly volume check per zone to identify the zones causing an unexpected total."""
    tables = load_tables(spark, data_dir)
    today = to_local_date(as_of, time_zone)
    recent_df = tables.during(
        tables.spec.live.sets, "first_seen", months_needed(Period.day(today, time_zone))
    )
    return check_zone_volumes(recent_df, today, tolerance, time_zone)


def zone_health_scorecard(
    spark: SparkSession, data_dir: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return one row per zone with size, freshness, signing and integrity metrics for its live sets."""
    tables = load_tables(spark, data_dir)
    side = tables.spec.live
    classified_df = tables.per_share(
        lambda shard: classify_sets(
            shard.live, shard.stacked(side.children, "set_id"), side
        )
    )
    return health.score_zones(tables.zones, classified_df, as_of)


def zone_subtree_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Roll up live and active set counts through the zone hierarchy, so a stale subtree is visible at its root."""
    tables = load_tables(spark, data_dir)
    return health.compute_subtree_counts(tables.zones, tables.live, as_of)


def zone_extract(
    spark: SparkSession,
    data_dir: str,
    zone_ids: Sequence[int] | None = None,
    period: Period = AUDIT_MONTH,
    out_dir: str | None = None,
) -> DataFrame:
    """Extract all rows for the given zones to the data directory ``out_dir`` for analysis, and summarize its tables.

    ``zone_ids`` defaults to the zones containing a set that was first seen in ``period`` and is missing its payload.
    """
    selected_zone_ids = zone_ids
    if selected_zone_ids is None:
        integrity_df = period_integrity_check(spark, data_dir, period)
        selected_zone_ids = integrity_df.filter(
            F.col("outcome") == MISSING_PAYLOAD
        ).select("zone_id")
    out_dir = out_dir or new_scratch_path(spark, "zone-extract")
    return describe_tables(
        extract_zones(load_tables(spark, data_dir), selected_zone_ids, out_dir)
    )
