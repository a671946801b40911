WITH lifetimes AS (
    SELECT rr_type, last_seen - first_seen AS lifetime
    FROM exp_rrset
    WHERE first_seen > 0 AND first_seen <= last_seen
)
SELECT
    rr_type,
    count(*) AS n_sets,
    count(*) FILTER (lifetime = 0) AS n_unchanged,
    avg(lifetime) AS mean_seconds,
    list(lifetime ORDER BY lifetime)[(n_sets * 50 + 99) // 100] AS p50,
    list(lifetime ORDER BY lifetime)[(n_sets * 90 + 99) // 100] AS p90,
    list(lifetime ORDER BY lifetime)[(n_sets * 99 + 99) // 100] AS p99,
    max(lifetime) AS max_seconds
FROM lifetimes
GROUP BY rr_type
