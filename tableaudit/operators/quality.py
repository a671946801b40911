"""Data quality checks for invalid and duplicate rows, which row counts alone cannot detect."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.functions.epochs import UTC_ZONE, epoch_to_month
from tableaudit.operators.keys import KeySet
from tableaudit.operators.skew import lookup_join
from tableaudit.periods import to_epoch_seconds
from tableaudit.spec import DNS_STORE, AuditSpec


def validate_sets(
    sets: DataFrame, zones: DataFrame, as_of: datetime, spec: AuditSpec = DNS_STORE
) -> DataFrame:
    """Add ``faults``: the comma-separated codes of the rules that a set violates, or null if it is valid."""
    first_seen = F.col("first_seen")
    last_seen = F.col("last_seen")
    rules = {
        "NO_ZONE": F.col("zone_id").isNull(),
        "UNKNOWN_ZONE": F.col("zone_id").isNotNull() & F.col("is_monitored").isNull(),
        "UNMAPPED_TYPE": F.col("rr_type").isNull()
        | ~F.col("rr_type").isin(*spec.live.routes),
        "NULL_TIME": first_seen.isNull() | last_seen.isNull(),
        "ZERO_TIME": F.least(first_seen, last_seen) <= 0,
        "FUTURE_TIME": F.greatest(first_seen, last_seen) > to_epoch_seconds(as_of),
        "REVERSED_TIMES": last_seen < first_seen,
    }
    violation_codes = F.concat_ws(
        ",", *(F.when(violated, code) for code, violated in rules.items())
    )
    monitored_zones = zones.select(
        F.col("id").alias("zone_id"), F.lit(True).alias("is_monitored")
    )
    joined = lookup_join(sets, monitored_zones, "zone_id")
    return joined.select(
        *sets.columns, F.nullif(violation_codes, F.lit("")).alias("faults")
    )


def find_duplicate_rows(children: DataFrame) -> DataFrame:
    """Find ``rdata`` values that appear more than once for the same set in a child table.

    ``n_ids`` distinguishes exact duplicates from rows reinserted with a new id; ``keep_id`` is the lowest id.

    Candidates are identified by row hash, so other rows are filtered out at the scan and their ``rdata`` is never shuffled.
    """
    keys = ["table_name", "set_id", "rdata"]
    hashed = children.filter(F.col("set_id").isNotNull()).withColumn(
        "digest", F.xxhash64(*keys)
    )
    duplicate_hashes = KeySet.of(
        hashed.sparkSession,
        hashed.groupBy("digest").count().filter(F.col("count") > 1).drop("count"),
    )
    metrics = (
        F.count("*").alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.min("id").alias("keep_id"),
    )
    return (
        duplicate_hashes.unranged()
        .narrow(hashed, "digest")
        .groupBy(keys)
        .agg(*metrics)
        .filter(F.col("n_rows") > 1)
    )


def find_duplicate_sets(sets: DataFrame) -> DataFrame:
    """Find sets stored under multiple ids in a table, matching on zone, record type and ``first_seen``."""
    valid_sets = sets.filter(F.col("first_seen") > 0).dropna(
        subset=["zone_id", "rr_type"]
    )
    return (
        valid_sets.groupBy("table_name", "zone_id", "rr_type", "first_seen")
        .agg(
            F.count("*").alias("n_ids"),
            F.min("id").alias("keep_id"),
            F.max("last_seen").alias("last_seen"),
        )
        .filter(F.col("n_ids") > 1)
    )


def count_sightings(links: DataFrame) -> DataFrame:
    """Count link rows per ``set_id`` and ``seen`` timestamp, ignoring rows where either is null."""
    return links.dropna(subset=["set_id", "seen"]).groupBy("set_id", "seen").count()


def count_duplicate_sightings(
    sightings: DataFrame, time_zone: str = UTC_ZONE
) -> DataFrame:
    """Aggregate the output of ``count_sightings`` into total and duplicate link row counts per month."""
    n_rows = F.sum("count")
    n_duplicates = F.sum(F.col("count") - 1)
    return sightings.groupBy(epoch_to_month("seen", time_zone).alias("month")).agg(
        n_rows.alias("n_rows"),
        n_duplicates.alias("n_surplus"),
        (n_duplicates / n_rows).alias("surplus_share"),
    )
