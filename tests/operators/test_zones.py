from collections import defaultdict
from datetime import date
from fractions import Fraction
from statistics import mean, pstdev, pvariance

import pytest

from tableaudit import Period
from tableaudit.operators.zones import calibrate_band, check_avg_band
from tableaudit.plans.zones.jobs import zone_band_calibration
from tests.support.comparing import collect_by_key, sql_rows
from tests.support.stores import at

CALIBRATION_COLUMNS = (
    "n_zones",
    "n_kept",
    "n_rounds",
    "mean_sets",
    "sd_sets",
    "max_kept",
)


@pytest.fixture
def may_with(frame):
    """Return a factory that builds sets first seen in May 2019 from per-zone set counts."""

    def build_sets(counts):
        rows = [
            (zone, at("2019-05-09"))
            for zone, count in enumerate(counts)
            for _ in range(count)
        ]
        return frame("zone_id long, first_seen long", rows)

    return build_sets


def reference_sigma_clip(counts):
    remaining, n_rounds = list(map(Fraction, counts)), 0
    while True:
        mean_count, variance = mean(remaining), pvariance(remaining)
        inliers = [
            count for count in remaining if (count - mean_count) ** 2 <= 9 * variance
        ]
        if inliers == remaining:
            return pytest.approx(
                (
                    len(counts),
                    len(remaining),
                    n_rounds,
                    float(mean_count),
                    pstdev(remaining),
                    int(max(remaining)),
                )
            )
        remaining, n_rounds = inliers, n_rounds + 1


@pytest.mark.parametrize(
    ("counts", "average", "status"),
    [
        ([6], 6.0, "PASS"),
        ([9, 11], 10.0, "PASS"),
        ([1] * 31 + [2], 1.0313, "FAIL"),
        ([], None, "FAIL"),
    ],
)
def test_band_bounds_are_inclusive_and_average_rounds_half_up(
    may_with, counts, average, status
):
    result = check_avg_band(may_with(counts), Period.month(date(2019, 5, 1))).first()
    assert (result.avg_sets, result.status) == (average, status)


@pytest.mark.parametrize(
    ("counts", "n_rounds"),
    [
        ([4], 0),
        ([1] * 9 + [8], 0),
        ([1] * 10 + [8], 1),
        ([1] * 20 + [3, 9, 27, 81, 243, 729], 6),
    ],
    ids=[
        "one zone",
        "exactly three deviations",
        "just beyond",
        "outliers behind outliers",
    ],
)
def test_sigma_clipping_repeats_until_no_outliers_remain(may_with, counts, n_rounds):
    result = calibrate_band(may_with(counts)).select(*CALIBRATION_COLUMNS).first()
    assert result.n_rounds == n_rounds
    assert tuple(result) == reference_sigma_clip(counts)


def test_zone_band_calibration_matches_brute_force(spark, data_dir):
    counts_by_month = defaultdict(list)
    zone_counts_sql = """
        SELECT date_trunc('month', epoch_ms(first_seen * 1000))::DATE AS month, count(*)
        FROM rrset WHERE first_seen IS NOT NULL AND zone_id IS NOT NULL GROUP BY month, zone_id
    """
    for month, count in sql_rows(data_dir, zone_counts_sql):
        counts_by_month[month].append(count)
    expected = {
        month: reference_sigma_clip(counts) for month, counts in counts_by_month.items()
    }
    assert (
        collect_by_key(
            zone_band_calibration(spark, data_dir), "month", *CALIBRATION_COLUMNS
        )
        == expected
    )
