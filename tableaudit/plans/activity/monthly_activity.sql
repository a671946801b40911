WITH happenings AS (
    SELECT 'added' AS kind, first_seen AS time FROM rrset
    UNION ALL SELECT 'updated', last_seen FROM rrset WHERE first_seen <> last_seen
    UNION ALL SELECT 'removed', first_seen FROM exp_rrset
    UNION ALL SELECT 'ended', last_seen FROM exp_rrset
)
SELECT
    date_trunc('month', epoch_ms(time * 1000))::DATE AS month,
    count(*) FILTER (kind = 'added') AS n_added,
    count(*) FILTER (kind = 'updated') AS n_updated,
    count(*) FILTER (kind = 'removed') AS n_removed,
    count(*) FILTER (kind = 'ended') AS n_ended
FROM happenings
WHERE time IS NOT NULL
GROUP BY month
