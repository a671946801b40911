WITH days AS (SELECT range::DATE AS day FROM range(DATE '2017-05-01', DATE '2019-09-01', INTERVAL 1 DAY)),
counts AS (
    SELECT
        day,
        (SELECT count(*) FROM rrset WHERE epoch_ms(first_seen * 1000)::DATE = day) AS n_added,
        (SELECT count(*) FROM rrset WHERE epoch_ms(last_seen * 1000)::DATE = day AND first_seen <> last_seen)
            AS n_updated
    FROM days
)
SELECT *, if(n_updated = 0, 'WARN', 'PASS') AS status FROM counts
