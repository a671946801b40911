WITH days AS (SELECT range::DATE AS day FROM range(DATE '2017-05-01', DATE '2019-09-01', INTERVAL 1 DAY)),
spans AS (
    SELECT rr_type, epoch_ms(first_seen * 1000)::DATE AS first_day, epoch_ms(last_seen * 1000)::DATE AS last_day
    FROM (SELECT * FROM rrset UNION ALL SELECT * FROM exp_rrset)
    WHERE first_seen <= last_seen
)
SELECT
    day,
    rr_type,
    count(*) AS n_observed,
    count(*) FILTER (first_day = day) AS n_started,
    count(*) FILTER (last_day = day) AS n_ended
FROM days
JOIN spans ON day BETWEEN first_day AND last_day
GROUP BY day, rr_type
