import random
from statistics import mean

import pytest

from tableaudit.plans.estimates.jobs import early_expiry_model
from tableaudit.sources.versions import get_latest_path
from tests.support.comparing import collect_by_key, collect_row_multiset, sql_rows
from tests.support.stores import DAY, at, write_store

LABELLED_SQL = """
    SELECT *, (table_name = 'exp_rrset' AND last_seen - first_seen < 30 * 86400)::INT AS label
    FROM (SELECT 'rrset' AS table_name, * FROM rrset UNION ALL SELECT 'exp_rrset', * FROM exp_rrset)
    WHERE first_seen > 0 AND first_seen <= last_seen
"""
TYPE_BASELINE_SQL = f"""
    WITH sets AS ({LABELLED_SQL}), training AS (FROM sets WHERE first_seen < {at("2019-03-01")})
    SELECT table_name, id, label, coalesce(rate, (SELECT avg(label) FROM training))
    FROM sets LEFT JOIN (SELECT rr_type, avg(label) AS rate FROM training GROUP BY rr_type) USING (rr_type)
    WHERE first_seen >= {at("2019-03-01")} AND first_seen < {at("2019-07-01")}
"""


def make_archived_set(id_, first_seen_date, expires_early, zone_id=1, rr_type=2):
    first_seen = at(first_seen_date)
    last_seen = first_seen + 30 * DAY - expires_early
    return dict(
        id=id_,
        zone_id=zone_id,
        rr_type=rr_type,
        first_seen=first_seen,
        last_seen=last_seen,
    )


def read_reported_errors(spark, out_dir):
    return spark.read.parquet(get_latest_path(spark, f"{out_dir}/errors")).first()


def test_model_beats_type_baseline_on_holdout_and_reports_error_metrics(
    spark, sample_dir, tmp_path
):
    baseline = sql_rows(sample_dir, TYPE_BASELINE_SQL)
    scores = early_expiry_model(spark, sample_dir, out_dir=str(tmp_path)).collect()
    assert sorted(row[:3] for row in scores) == sorted(row[:3] for row in baseline)

    model_error, baseline_error = (
        mean((label - p) ** 2 for *_, label, p in rows) for rows in (scores, baseline)
    )
    assert model_error < baseline_error
    assert tuple(read_reported_errors(spark, tmp_path)) == pytest.approx(
        (len(scores), model_error, baseline_error)
    )


def test_falls_back_to_baseline_when_zone_expiry_rates_drift(
    spark, tmp_path, as_if_large
):
    rng = random.Random(0)
    # Early expiry is concentrated in even zones at first, then shifts to odd zones from the holdout months onward.
    phases = [("2018-01-10", 0)] * 3 + [("2019-01-10", 1), ("2019-04-10", 1)]
    cases = [
        (day, zone, 0.9 if zone % 2 == parity else 0.1)
        for day, parity in phases
        for zone in range(20)
    ] * 20
    sets = [
        make_archived_set(id_, day, rng.random() < rate, zone)
        for id_, (day, zone, rate) in enumerate(cases)
    ]
    early_expiry_model(
        spark, write_store(tmp_path / "store", exp_rrset=sets), out_dir=str(tmp_path)
    )
    errors = read_reported_errors(spark, tmp_path)
    assert errors.model_error == pytest.approx(errors.baseline_error)


def test_unseen_types_get_global_rate_regardless_of_label(spark, tmp_path):
    train_rows = [make_archived_set(id_, "2018-01-10", id_ == 0) for id_ in range(4)]
    holdout_rows = [
        make_archived_set(10, "2019-03-01", True, None, None),
        make_archived_set(11, "2019-06-30", False, 99, 99),
    ]
    scores_df = early_expiry_model(
        spark, write_store(tmp_path, exp_rrset=train_rows + holdout_rows)
    )
    assert collect_by_key(scores_df, "id", "label", "probability") == {
        10: (1, 0.25),
        11: (0, 0.25),
    }


def test_probability_defaults_to_half_without_training_data(spark, tmp_path):
    scores_df = early_expiry_model(
        spark,
        write_store(tmp_path, exp_rrset=[make_archived_set(1, "2019-04-01", True)]),
    )
    assert collect_row_multiset(scores_df, "probability") == {(0.5,): 1}
