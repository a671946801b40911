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
judged AS (
    SELECT run_id, unnest(['rrset', 'rrsig', 'rr', 'dnskey', 'ds', 'tlsa', 'rrset_exp_rel']) AS table_name
    FROM runs
    WHERE previous_run_id IS NOT NULL
),
facts AS (
    SELECT
        run_id,
        table_name,
        inserted,
        twin_delta,
        count(inserted) OVER run = 7 AS is_whole,
        max(inserted) FILTER (table_name = 'rrset') OVER run AS root_inserted,
        bool_or(inserted > 0 AND table_name NOT LIKE 'rrset%') OVER run AS child_grew,
        bool_or(inserted <> 0 AND table_name NOT LIKE 'rrset%') OVER run AS child_moved
    FROM judged
    LEFT JOIN summary USING (run_id, table_name)
    WINDOW run AS (PARTITION BY run_id)
),
reasons AS (
    SELECT
        *,
        CASE
            WHEN NOT is_whole THEN NULL
            WHEN inserted < 0 THEN 'ROW_LOSS'
            WHEN table_name <> 'rrset' AND twin_delta < 0 THEN 'ARCHIVE_LOSS'
            WHEN inserted > 0 AND if(table_name = 'rrset', NOT child_grew, root_inserted <= 0) THEN 'GREW_ALONE'
            WHEN table_name = 'rrset' AND inserted = 0 AND child_moved THEN 'CHILDREN_MOVED'
        END AS reason
    FROM facts
)
SELECT
    run_id,
    table_name,
    inserted,
    CASE WHEN NOT is_whole THEN 'SKIPPED' WHEN reason IS NULL THEN 'PASS' ELSE 'FAIL' END AS verdict,
    reason
FROM reasons
