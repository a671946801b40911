WITH counts AS (
    SELECT zone_id, count(*) FILTER (month < '2019-08') AS past, count(*) FILTER (month = '2019-08') AS actual
    FROM (SELECT zone_id, strftime(epoch_ms(first_seen * 1000), '%Y-%m') AS month FROM rrset)
    WHERE month BETWEEN '2019-05' AND '2019-08'
    GROUP BY zone_id
)
SELECT
    zone_id,
    past // 3 AS expected,
    actual,
    actual - expected AS deviation,
    CASE WHEN past = 0 THEN 'SKIPPED' WHEN abs(deviation) <= 100 THEN 'PASS' ELSE 'FAIL' END AS status,
    rank() OVER (ORDER BY abs(deviation) DESC) AS deviation_rank
FROM counts
