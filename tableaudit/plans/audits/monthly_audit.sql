WITH days AS (SELECT DATE '2019-08-31' AS day),
gauge AS (
    SELECT date_trunc('month', epoch_ms(ts * 1000))::DATE AS month, arg_max(n_rows, id) AS n_zones
    FROM count_ledger
    WHERE table_name = 'zones'
    GROUP BY ALL
),
intake AS (
    SELECT date_trunc('month', epoch_ms(first_seen * 1000))::DATE AS month, count(*) AS n_sets
    FROM rrset
    GROUP BY ALL
),
slots AS (
    SELECT day, back, date_trunc('month', day - back)::DATE AS month
    FROM (SELECT day, unnest([0, 31, 62, 92]) AS back FROM days)
),
figures AS (
    SELECT
        day AS audit_date,
        coalesce(sum(n_sets) FILTER (back = 0), 0)::BIGINT AS actual,
        coalesce(sum(n_sets) FILTER (back > 0), 0)::BIGINT AS past_rows,
        past_rows // 3 AS avg_rows,
        max(n_zones) FILTER (back = 0) AS zones_now,
        if(count(*) FILTER (back > 0 AND n_zones <> 0) = 3, sum(n_zones) FILTER (back > 0) // 3, zones_now)::BIGINT
            AS avg_zones
    FROM slots
    LEFT JOIN intake USING (month)
    LEFT JOIN gauge USING (month)
    GROUP BY day
),
judged AS (
    SELECT
        *,
        if(past_rows > 0 AND avg_zones <> 0, avg_rows // avg_zones * zones_now, NULL) AS expected,
        CASE WHEN expected IS NULL THEN 'SKIPPED' WHEN abs(actual - expected) <= 100 THEN 'PASS' ELSE 'FAIL' END
            AS status
    FROM figures
)
SELECT
    avg_rows,
    avg_zones,
    zones_now,
    expected,
    if(expected < 100, 0, expected - 100) AS expected_lo,
    expected + 100 AS expected_hi,
    actual,
    status
FROM judged
