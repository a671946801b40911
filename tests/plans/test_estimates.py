"""Tests that sketch- and sample-based estimates stay within their documented error bounds."""

from math import ceil, floor, sqrt

import pytest
from pyspark.sql import functions as F

from tableaudit import Period
from tableaudit.operators.coverage import estimate_polled_zones
from tableaudit.operators.distributions import find_heavy_hitters
from tableaudit.plans.estimates import jobs
from tableaudit.plans.integrity.jobs import payload_integrity_full
from tests.support.comparing import collect_by_key, sql_rows
from tests.support.stores import DAY, at

WINDOW_COLUMNS = ("zones_1d", "zones_7d", "zones_30d")


def test_polled_zone_estimates_are_within_five_percent(spark, data_dir):
    exact_sql = """
        WITH polls AS (SELECT epoch_ms(seen * 1000)::DATE AS polled, zone_id FROM stat_rows WHERE zone_id IS NOT NULL)
        SELECT
            day,
            count(*) FILTER (polled = day),
            count(DISTINCT zone_id) FILTER (polled = day),
            count(DISTINCT zone_id) FILTER (polled > day - 7),
            count(DISTINCT zone_id)
        FROM (SELECT range::DATE AS day FROM range(DATE '2017-05-01', DATE '2019-09-01', INTERVAL 1 DAY))
        LEFT JOIN polls ON polled BETWEEN day - 29 AND day
        GROUP BY day
    """
    expected = {
        day: (n_rows, *(pytest.approx(n_zones, rel=0.05) for n_zones in window_counts))
        for day, n_rows, *window_counts in sql_rows(data_dir, exact_sql)
    }
    assert (
        collect_by_key(
            jobs.approx_polled_zones(spark, data_dir), "day", "n_rows", *WINDOW_COLUMNS
        )
        == expected
    )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    day = F.floor(F.col("id") / 40_000)
    polls_df = spark.range(1_200_000).select(
        (at("2019-06-01") + day * DAY).alias("seen"),
        (F.col("id") - day * 20_000).alias("zone_id"),
    )
    estimates = (
        estimate_polled_zones(polls_df, Period.parse("2019-06-30/2019-06-30"))
        .select(*WINDOW_COLUMNS)
        .first()
    )
    assert tuple(estimates) == pytest.approx((40_000, 160_000, 620_000), rel=0.03)


def test_gap_quantiles_are_observed_values_within_rank_error(
    spark, data_dir, as_if_large
):
    exact_sql = """
        SELECT date_trunc('month', epoch_ms(seen * 1000))::DATE, list(gap ORDER BY gap)
        FROM (
            SELECT seen, seen - lag(seen) OVER (PARTITION BY set_id ORDER BY seen) AS gap
            FROM (SELECT DISTINCT set_id, seen FROM rrset_exp_rel WHERE set_id IS NOT NULL AND seen IS NOT NULL)
        )
        WHERE gap IS NOT NULL
        GROUP BY ALL
    """
    gaps_by_month = dict(sql_rows(data_dir, exact_sql))
    rows = jobs.approx_sighting_gap_quantiles(spark, data_dir).collect()
    assert sorted(row.month for row in rows) == sorted(gaps_by_month)
    for row in rows:
        gaps = gaps_by_month[row.month]
        assert (row.n_gaps, row.max_gap) == (len(gaps), gaps[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = floor((quantile - 0.005) * len(gaps))
            max_rank = ceil((quantile + 0.005) * len(gaps))
            assert estimate in gaps[max(min_rank - 1, 0) : max_rank]


def test_heavy_hitters_match_exact_counts_at_one_percent_threshold(spark, data_dir):
    key_columns = {
        "rrset": "zone_id",
        "exp_rrset": "zone_id",
        "stat_rows": "zone_id",
        "rrset_exp_rel": "set_id",
    }
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{table}', {key}, count(*) AS n, sum(count(*)) OVER ()::BIGINT AS total
        FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} QUALIFY n * 100 >= total"""
        for table, key in key_columns.items()
    )
    assert sorted(jobs.approx_heavy_keys(spark, data_dir).collect()) == sorted(
        sql_rows(data_dir, exact_sql)
    )


def test_finds_heavy_hitters_regardless_of_partition_distribution(spark):
    row_id = F.col("id")
    key = F.when(row_id % 100 == 50, -1).when(row_id < 2_021, -2).otherwise(row_id)
    df = spark.range(200_000, numPartitions=16).select(key.alias("key"))
    assert collect_by_key(find_heavy_hitters(df, "key"), "key_value", "est_rows") == {
        -1: 2_000,
        -2: 2_001,
    }
