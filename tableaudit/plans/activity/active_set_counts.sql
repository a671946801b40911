WITH horizons AS (
    SELECT as_of, days, epoch(as_of)::BIGINT - days * 86400 AS cutoff
    FROM (VALUES
        (TIMESTAMP '2019-08-31 23:00:00', 7),
        (TIMESTAMP '2018-10-28 12:00:00', 7),
        (TIMESTAMP '2018-10-28 12:00:00', 30)
    ) AS asked(as_of, days)
)
SELECT *, (SELECT count(*) FROM rrset WHERE last_seen > cutoff) AS n_active FROM horizons
