WITH sets AS (
    SELECT
        *,
        prefix || 'rrset' AS table_name,
        prefix || CASE rr_type
            WHEN 48 THEN 'dnskey' WHEN 43 THEN 'ds' WHEN 52 THEN 'tlsa' WHEN 2 THEN 'rr' WHEN 6 THEN 'rr'
        END AS route
    FROM (SELECT '' AS prefix, * FROM rrset UNION ALL SELECT 'exp_', * FROM exp_rrset)
),
records AS (SELECT '' AS prefix, * FROM payload UNION ALL SELECT 'exp_', * FROM exp_payload)
SELECT
    s.table_name,
    rr_type,
    route AS routed_table,
    count(DISTINCT s.id) AS n_sets,
    count(*) FILTER (r.table_name = route) AS n_routed_rows,
    count(r.table_name) - n_routed_rows AS n_misplaced_rows
FROM sets AS s
LEFT JOIN (
    SELECT * FROM records WHERE table_name IN (prefix || 'rr', prefix || 'dnskey', prefix || 'ds', prefix || 'tlsa')
) AS r ON r.prefix = s.prefix AND r.set_id = s.id
GROUP BY s.table_name, rr_type, route
