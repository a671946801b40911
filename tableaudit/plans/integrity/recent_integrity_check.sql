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
last_run AS (SELECT * FROM count_ledger WHERE run_id = (SELECT max(run_id) FROM count_ledger)),
inserts AS (
    SELECT
        (SELECT count(*) FROM exp_rrset)
            - coalesce(arg_max(n_rows, id) FILTER (table_name = 'exp_rrset'), 0) AS archived,
        (SELECT count(*) FROM rrset)
            - coalesce(arg_max(n_rows, id) FILTER (table_name = 'rrset'), 0) AS live_delta
    FROM last_run
),
recent AS (
    SELECT
        table_name,
        id,
        outcome,
        if(prefix = '', NULL, EXISTS (FROM rrset_exp_rel WHERE exp_set_id = outcomes.id)) AS linked
    FROM outcomes
    WHERE (SELECT archived >= 0 AND archived + live_delta >= 0 FROM inserts)
        AND id >= if(
            prefix = '',
            (SELECT max(id) FROM rrset) - (SELECT archived + live_delta FROM inserts),
            (SELECT max(id) FROM exp_rrset) - (SELECT archived FROM inserts)
        )
)
SELECT * FROM recent
UNION ALL
SELECT unnest(['rrset', 'exp_rrset']), NULL, 'SKIPPED', NULL
FROM inserts
WHERE archived < 0 OR archived + live_delta < 0
