WITH monitored AS (
    SELECT table_name, place
    FROM unnest([
        'rrset', 'exp_rrset', 'rrsig', 'exp_rrsig', 'rr', 'exp_rr', 'dnskey', 'exp_dnskey', 'ds', 'exp_ds',
        'tlsa', 'exp_tlsa', 'rrset_exp_rel', 'run_stats', 'zone_stats', 'key_stats', 'nameserver_stats',
        'tlsa_stats', 'zones'
    ]) WITH ORDINALITY AS listed(table_name, place)
),
runs AS (
    SELECT run_id, min(ts) AS started, max(ts) AS finished, count(*) AS n_entries, list(DISTINCT table_name) AS names
    FROM count_ledger
    GROUP BY run_id
)
SELECT
    run_id,
    lag(run_id) OVER (ORDER BY run_id) AS previous_run_id,
    started,
    finished,
    n_entries,
    n_entries - len(names) AS n_repeats,
    coalesce(
        (SELECT string_agg(table_name, ',' ORDER BY place) FROM monitored WHERE NOT list_contains(names, table_name)),
        ''
    ) AS missing_tables,
    if(run_id = max(run_id) OVER (), run_id + 1, NULL) AS next_run_id
FROM runs
