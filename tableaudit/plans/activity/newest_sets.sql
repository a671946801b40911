WITH candidates AS (
    SELECT 'newest' AS listing, 3 AS n, * FROM rrset
    UNION ALL SELECT 'after_cutoff', 100, * FROM rrset WHERE first_seen > epoch(TIMESTAMP '2018-10-28 11:10:50')
    UNION ALL SELECT 'before_now', 100, * FROM rrset WHERE first_seen < 1567292400
    UNION ALL SELECT 'last_250_days', 100, * FROM rrset WHERE first_seen > 1567292400 - 250 * 86400
)
SELECT
    listing,
    id,
    row_number() OVER (PARTITION BY listing ORDER BY id DESC)::INT AS place,
    epoch_ms(first_seen * 1000) AS first_seen,
    epoch_ms(last_seen * 1000) AS last_seen
FROM candidates
QUALIFY place <= n
