from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from tableaudit import DNS_STORE
from tableaudit.plans.estimates.jobs import daily_intake_forecast
from tests.support.comparing import collect_row_multiset, sql_rows
from tests.support.stores import at, write_store

DAYS = [date(2019, 5, 1) + timedelta(days=offset) for offset in range(123)]
N_TRAINING = 92


def test_forecast_matches_least_squares_fit_on_training_days(spark, data_dir):
    sets_sql = "SELECT rr_type, epoch_ms(first_seen * 1000)::DATE FROM (FROM rrset UNION ALL FROM exp_rrset)"
    counts = Counter(
        (DNS_STORE.live.routes.get(rr_type), day)
        for rr_type, day in sql_rows(data_dir, sets_sql)
    )
    design_matrix = np.array(
        [[offset, *np.eye(7)[day.weekday()]] for offset, day in enumerate(DAYS)]
    )

    expected = {}
    for route in DNS_STORE.live.payloads:
        actual = np.array([counts[route, day] for day in DAYS])
        fitted = (
            design_matrix
            @ np.linalg.lstsq(design_matrix[:N_TRAINING], actual[:N_TRAINING])[0]
        )
        rmse = np.sqrt(np.mean((actual - fitted)[:N_TRAINING] ** 2))
        for day, count, predicted in list(zip(DAYS, actual, fitted, strict=True))[
            N_TRAINING:
        ]:
            status = "WARN" if abs(count - predicted) > 3 * rmse + 0.5 else "PASS"
            expected[route, day] = (
                count,
                pytest.approx(predicted, abs=1e-9),
                pytest.approx(rmse),
                status,
            )

    assert {
        row[:2]: row[2:] for row in daily_intake_forecast(spark, data_dir).collect()
    } == expected


def test_flags_only_anomalous_day(spark, tmp_path):
    days = [day for day in DAYS if day.weekday() < 5 and day != date(2019, 8, 14)]
    sets = [
        dict(id=id_, rr_type=43, first_seen=at(str(day)))
        for id_, day in enumerate(days)
    ]
    flagged_df = daily_intake_forecast(spark, write_store(tmp_path, rrset=sets)).filter(
        "status != 'PASS'"
    )
    assert collect_row_multiset(flagged_df, "route", "day") == {
        ("ds", date(2019, 8, 14)): 1
    }
