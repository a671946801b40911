WITH monitored AS (
    SELECT table_name, place
    FROM unnest([
        'rrset', 'exp_rrset', 'rrsig', 'exp_rrsig', 'rr', 'exp_rr', 'dnskey', 'exp_dnskey', 'ds', 'exp_ds',
        'tlsa', 'exp_tlsa', 'rrset_exp_rel', 'run_stats', 'zone_stats', 'key_stats', 'nameserver_stats',
        'tlsa_stats', 'zones'
    ]) WITH ORDINALITY AS listed(table_name, place)
),
ids AS (
    SELECT 'rrset' AS table_name, id FROM rrset
    UNION ALL SELECT 'exp_rrset', id FROM exp_rrset
    UNION ALL SELECT 'rrsig', id FROM rrsig
    UNION ALL SELECT 'exp_rrsig', id FROM exp_rrsig
    UNION ALL SELECT 'rrset_exp_rel', id FROM rrset_exp_rel
    UNION ALL SELECT 'run_stats', id FROM run_stats
    UNION ALL SELECT 'zones', id FROM zones
    UNION ALL SELECT table_name, id FROM payload WHERE table_name IN ('rr', 'dnskey', 'ds', 'tlsa')
    UNION ALL SELECT table_name, id FROM exp_payload
        WHERE table_name IN ('exp_rr', 'exp_dnskey', 'exp_ds', 'exp_tlsa')
    UNION ALL SELECT table_name, id FROM stat_rows
        WHERE table_name IN ('zone_stats', 'key_stats', 'nameserver_stats', 'tlsa_stats')
),
counts AS (
    SELECT
        table_name,
        (SELECT count(id) FROM ids WHERE ids.table_name = monitored.table_name) AS current_rows,
        coalesce((
            SELECT arg_max(n_rows, id) FROM count_ledger AS entry
            WHERE entry.table_name = monitored.table_name AND run_id = (SELECT max(run_id) FROM count_ledger)
        ), 0) AS previous_rows
    FROM monitored
),
growth AS (
    SELECT
        own.*,
        twin.current_rows - twin.previous_rows AS twin_inserted,
        if(own.table_name = 'zones', 0, own.current_rows - own.previous_rows + coalesce(twin_inserted, 0))
            AS inserted
    FROM counts AS own
    LEFT JOIN counts AS twin ON twin.table_name = 'exp_' || own.table_name
),
facts AS (
    SELECT
        max(inserted) FILTER (table_name = 'rrset') AS root_inserted,
        max(inserted) FILTER (table_name = 'exp_rrset') AS archive_inserted,
        bool_or(inserted > 0) FILTER (table_name IN ('rrsig', 'rr', 'dnskey', 'ds', 'tlsa')) AS child_grew,
        bool_or(inserted <> 0) FILTER (table_name IN ('rrsig', 'rr', 'dnskey', 'ds', 'tlsa')) AS child_moved,
        EXISTS (
            FROM rrset_exp_rel WHERE month(epoch_ms(seen * 1000)) = 8 AND exp_set_id IS NOT NULL
        ) AS links_filled
    FROM growth
),
checked AS (
    SELECT
        table_name,
        inserted,
        CASE
            WHEN inserted >= 0 THEN 'PASS'
            WHEN table_name = 'exp_rrset' OR table_name LIKE '%stats' THEN 'WARN'
            ELSE 'FAIL'
        END AS row_loss,
        CASE WHEN table_name = 'rrset' THEN if(inserted > 0 AND NOT child_grew, 'FAIL', 'PASS') END AS root_growth,
        CASE WHEN table_name = 'rrset' THEN if(inserted = 0 AND child_moved, 'FAIL', 'PASS') END AS root_idle,
        CASE
            WHEN table_name <> 'rrset' THEN NULL
            WHEN root_inserted = 0 AND child_moved THEN 'SKIPPED'
            WHEN EXISTS (
                FROM rrset WHERE epoch_ms(last_seen * 1000)::DATE = '2019-08-31' AND first_seen <> last_seen
            ) THEN 'PASS'
            ELSE 'WARN'
        END AS updated_today,
        CASE
            WHEN table_name <> 'exp_rrset' THEN NULL
            WHEN root_inserted = 0 AND child_moved THEN 'SKIPPED'
            WHEN EXISTS (
                FROM exp_rrset
                WHERE strftime(epoch_ms(last_seen * 1000), '%Y-%m') = '2019-08'
                    AND (first_seen IS NULL OR first_seen = last_seen)
            ) THEN 'WARN'
            ELSE 'PASS'
        END AS archive_changed,
        CASE WHEN table_name IN ('rrsig', 'rr', 'dnskey', 'ds', 'tlsa', 'rrset_exp_rel')
            THEN if(inserted > 0 AND root_inserted <= 0, 'FAIL', 'PASS')
        END AS child_growth,
        CASE WHEN table_name LIKE '%stats' THEN if(inserted = 0 AND root_inserted > 0, 'WARN', 'PASS') END
            AS stats_growth,
        CASE WHEN table_name = 'rrset_exp_rel' THEN if(links_filled, 'PASS', 'FAIL') END AS link_populated
    FROM growth, facts
    WHERE table_name NOT IN ('run_stats', 'zones')
)
SELECT check_name, table_name, inserted, status
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (table_name, inserted)) INTO NAME check_name VALUE status)
