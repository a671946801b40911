WITH months AS (SELECT range::DATE AS month FROM range(DATE '2017-05-01', DATE '2019-09-01', INTERVAL 1 MONTH)),
gauge AS (
    SELECT date_trunc('month', epoch_ms(ts * 1000))::DATE AS month, arg_max(n_rows, id) AS n_zones
    FROM count_ledger
    WHERE table_name = 'zones'
    GROUP BY ALL
),
intake AS (
    SELECT date_trunc('month', epoch_ms(first_seen * 1000))::DATE AS month, count(*) AS n_sets
    FROM (SELECT first_seen FROM rrset UNION ALL SELECT first_seen FROM exp_rrset)
    GROUP BY ALL
),
slots AS (
    SELECT judged_month, back, (judged_month - to_months(back))::DATE AS month
    FROM (SELECT month AS judged_month, unnest([0, 1, 2, 3]) AS back FROM months)
),
figures AS (
    SELECT
        judged_month,
        coalesce(sum(n_sets) FILTER (back = 0), 0)::BIGINT AS actual,
        coalesce(sum(n_sets) FILTER (back > 0), 0)::BIGINT AS past_rows,
        coalesce(sum(n_zones) FILTER (back = 0), 0) AS zones_now,
        CASE
            WHEN past_rows = 0 OR zones_now <= 0 THEN NULL
            WHEN count(*) FILTER (back > 0 AND n_zones > 0) < 3 THEN past_rows // 3
            ELSE past_rows * zones_now // sum(n_zones) FILTER (back > 0)
        END::BIGINT AS expected
    FROM slots
    LEFT JOIN intake USING (month)
    LEFT JOIN gauge USING (month)
    GROUP BY judged_month
)
SELECT
    judged_month AS month,
    actual,
    past_rows,
    expected,
    if(expected < 100, 0, expected - 100) AS expected_lo,
    expected + 100 AS expected_hi,
    CASE WHEN expected IS NULL THEN 'SKIPPED' WHEN abs(actual - expected) <= 100 THEN 'PASS' ELSE 'FAIL' END
        AS status
FROM figures
