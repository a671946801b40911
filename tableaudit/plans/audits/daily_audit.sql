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
        ) AS links_filled,
        EXISTS (FROM count_ledger) AS has_history
    FROM growth
),
sets AS (
    SELECT
        *,
        prefix || 'rrset' AS table_name,
        prefix || CASE rr_type
            WHEN 48 THEN 'dnskey' WHEN 43 THEN 'ds' WHEN 52 THEN 'tlsa' WHEN 2 THEN 'rr' WHEN 6 THEN 'rr'
        END AS route
    FROM (SELECT '' AS prefix, * FROM rrset UNION ALL SELECT 'exp_', * FROM exp_rrset)
),
records AS (SELECT '' AS prefix, * FROM payload UNION ALL SELECT 'exp_', * FROM exp_payload),
recent AS (
    SELECT sets.*
    FROM sets
    JOIN growth USING (table_name)
    QUALIFY id >= max(id) OVER (PARTITION BY table_name) - inserted
),
faults AS (
    SELECT table_name
    FROM recent AS s
    WHERE route IS NOT NULL
        AND NOT EXISTS (FROM records AS r WHERE r.prefix = s.prefix AND r.table_name = s.route AND r.set_id = s.id)
    UNION ALL
    SELECT 'rrset_exp_rel'
    FROM recent
    WHERE table_name = 'exp_rrset' AND NOT EXISTS (FROM rrset_exp_rel WHERE exp_set_id = recent.id)
)
SELECT
    table_name,
    (SELECT coalesce(max(run_id), 0) + 1 FROM count_ledger) AS run_id,
    current_rows,
    previous_rows,
    inserted,
    CASE
        WHEN NOT has_history THEN NULL
        WHEN table_name = 'rrset' THEN
            if(inserted < 0 OR (inserted > 0 AND NOT child_grew) OR (inserted = 0 AND child_moved), 'FAIL', 'PASS')
        WHEN table_name IN ('rrsig', 'rr', 'dnskey', 'ds', 'tlsa') THEN
            if(inserted < 0 OR twin_inserted < 0 OR (inserted > 0 AND root_inserted <= 0), 'FAIL', 'PASS')
        WHEN table_name = 'rrset_exp_rel' THEN
            if(inserted < 0 OR NOT links_filled OR (inserted > 0 AND root_inserted <= 0), 'FAIL', 'PASS')
    END AS verdict,
    CASE WHEN table_name IN ('rrset', 'exp_rrset', 'rrset_exp_rel') AND least(root_inserted, archive_inserted) >= 0
        AND has_history
        THEN (SELECT count(*) FROM faults WHERE faults.table_name = growth.table_name)
    END AS broken
FROM growth, facts
