WITH sets AS (
    SELECT
        *,
        prefix || 'rrset' AS table_name,
        prefix || CASE rr_type
            WHEN 48 THEN 'dnskey' WHEN 43 THEN 'ds' WHEN 52 THEN 'tlsa' WHEN 2 THEN 'rr' WHEN 6 THEN 'rr'
        END AS route
    FROM (SELECT '' AS prefix, * FROM rrset UNION ALL SELECT 'exp_', * FROM exp_rrset)
),
records AS (SELECT '' AS prefix, * FROM payload UNION ALL SELECT 'exp_', * FROM exp_payload),
days AS (
    SELECT
        epoch_ms(first_seen * 1000)::DATE AS day,
        count(*) AS n_sets,
        count(*) FILTER (
            NOT EXISTS (FROM records AS r WHERE r.prefix = s.prefix AND r.table_name = s.route AND r.set_id = s.id)
        ) AS n_missing
    FROM sets AS s
    WHERE route IS NOT NULL AND first_seen IS NOT NULL
    GROUP BY day
)
SELECT
    *,
    n_missing / n_sets AS missing_rate,
    sum(n_missing) OVER earlier / sum(n_sets) OVER earlier AS baseline_rate
FROM days
WINDOW earlier AS (ORDER BY day RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
