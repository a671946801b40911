WITH months AS (SELECT range::DATE AS month FROM range(DATE '2017-05-01', DATE '2019-09-01', INTERVAL 1 MONTH)),
per_zone AS (
    SELECT date_trunc('month', epoch_ms(first_seen * 1000))::DATE AS month, zone_id, count(*) AS n
    FROM rrset
    GROUP BY ALL
)
SELECT
    month,
    coalesce(sum(n), 0)::BIGINT AS n_sets,
    count(n) AS n_zones,
    (n_sets * 20000 + n_zones) // (2 * nullif(n_zones, 0)) / 10000 AS avg_sets,
    if(avg_sets BETWEEN 6 AND 10, 'PASS', 'FAIL') AS status
FROM months
LEFT JOIN per_zone USING (month)
GROUP BY month
