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
tallies AS (
    SELECT
        coalesce(zones.id, zone_id) AS zone,
        zones.id IS NOT NULL AS is_monitored,
        name,
        count(live.id) AS n_sets,
        count(*) FILTER (outcome = 'MISSING_PAYLOAD') AS n_missing,
        count(*) FILTER (outcome = 'SIGNED') AS n_signed,
        max(last_seen) FILTER (last_seen <= 1567292400) AS last_seen
    FROM zones
    FULL JOIN (SELECT * FROM outcomes WHERE prefix = '' AND zone_id IS NOT NULL) AS live ON zone_id = zones.id
    GROUP BY ALL
)
SELECT
    zone AS zone_id,
    * EXCLUDE (zone, is_monitored),
    CASE
        WHEN NOT is_monitored THEN 'UNKNOWN'
        WHEN n_sets = 0 THEN 'EMPTY'
        WHEN n_missing > 0 THEN 'BROKEN'
        WHEN last_seen > 1567292400 - 7 * 86400 THEN 'OK'
        ELSE 'STALE'
    END AS status
FROM tallies
