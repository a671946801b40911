WITH entries AS (SELECT run_id, table_name, arg_max(n_rows, id) AS n_rows FROM count_ledger GROUP BY ALL),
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
),
numbered AS (SELECT run_id, row_number() OVER (ORDER BY run_id) AS place FROM runs),
stalls AS (
    SELECT
        stats.table_name,
        run_id,
        root.inserted AS new_sets,
        place - row_number() OVER (PARTITION BY stats.table_name ORDER BY run_id) AS episode
    FROM summary AS stats
    JOIN summary AS root USING (run_id)
    JOIN numbered USING (run_id)
    WHERE stats.table_name IN ('zone_stats', 'key_stats', 'nameserver_stats', 'tlsa_stats')
        AND root.table_name = 'rrset' AND place > 1 AND stats.delta = 0 AND root.inserted > 0
)
SELECT
    table_name,
    min(run_id) AS first_run_id,
    max(run_id) AS last_run_id,
    count(*) AS n_runs,
    sum(new_sets)::BIGINT AS n_new_sets,
    max(run_id) = (SELECT max(run_id) FROM runs) AS ongoing
FROM stalls
GROUP BY table_name, episode
