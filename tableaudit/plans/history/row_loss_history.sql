WITH monitored AS (
    SELECT table_name, place
    FROM unnest([
        'rrset', 'exp_rrset', 'rrsig', 'exp_rrsig', 'rr', 'exp_rr', 'dnskey', 'exp_dnskey', 'ds', 'exp_ds',
        'tlsa', 'exp_tlsa', 'rrset_exp_rel', 'run_stats', 'zone_stats', 'key_stats', 'nameserver_stats',
        'tlsa_stats', 'zones'
    ]) WITH ORDINALITY AS listed(table_name, place)
),
entries AS (SELECT run_id, table_name, arg_max(n_rows, id) AS n_rows FROM count_ledger GROUP BY ALL),
runs AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id
    FROM (SELECT DISTINCT run_id FROM count_ledger)
),
deltas AS (
    SELECT
        own.run_id,
        previous_run_id,
        own.table_name,
        own.n_rows AS current_rows,
        coalesce(earlier.n_rows, 0) AS previous_rows,
        current_rows - previous_rows AS delta
    FROM entries AS own
    JOIN runs ON runs.run_id = own.run_id
    LEFT JOIN entries AS earlier ON earlier.run_id = previous_run_id AND earlier.table_name = own.table_name
),
summary AS (
    SELECT
        own.*,
        twin.delta AS twin_delta,
        CASE
            WHEN own.table_name IN ('rrset', 'rrsig', 'rr', 'dnskey', 'ds', 'tlsa') THEN own.delta + twin.delta
            WHEN own.table_name = 'zones' THEN 0
            ELSE own.delta
        END AS inserted
    FROM deltas AS own
    LEFT JOIN deltas AS twin ON twin.run_id = own.run_id AND twin.table_name = 'exp_' || own.table_name
)
SELECT
    run_id,
    table_name,
    inserted,
    if(table_name = 'exp_rrset' OR table_name LIKE '%stats', 'WARN', 'FAIL') AS status,
    table_name IN ('rrset', 'exp_rrset') AS blocks_integrity
FROM summary
JOIN monitored USING (table_name)
WHERE previous_run_id IS NOT NULL AND inserted < 0 AND table_name NOT IN ('run_stats', 'zones')
