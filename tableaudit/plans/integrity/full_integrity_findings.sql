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
signatures AS (SELECT '' AS prefix, * FROM rrsig UNION ALL SELECT 'exp_', * FROM exp_rrsig),
outcomes AS (
    SELECT
        *,
        CASE
            WHEN route IS NULL THEN 'UNMAPPED_TYPE'
            WHEN NOT EXISTS (
                FROM records AS r WHERE r.prefix = s.prefix AND r.table_name = s.route AND r.set_id = s.id
            ) THEN 'MISSING_PAYLOAD'
            WHEN EXISTS (FROM signatures AS g WHERE g.prefix = s.prefix AND g.set_id = s.id) THEN 'SIGNED'
            ELSE 'UNSIGNED'
        END AS outcome
    FROM sets AS s
),
tested AS (
    SELECT 'payload_integrity' AS check_name, table_name, 'FAIL' AS severity, outcome = 'MISSING_PAYLOAD' AS is_faulty
    FROM outcomes
    UNION ALL
    SELECT 'routed_types', table_name, 'WARN', outcome = 'UNMAPPED_TYPE' FROM outcomes
    UNION ALL
    SELECT 'link_integrity', 'rrset_exp_rel', 'FAIL', NOT EXISTS (FROM rrset_exp_rel WHERE exp_set_id = exp_rrset.id)
    FROM exp_rrset
)
SELECT
    check_name,
    table_name,
    if(bool_or(is_faulty), severity, 'PASS') AS status,
    count(*) FILTER (is_faulty) AS observed
FROM tested
GROUP BY check_name, table_name, severity
