WITH sets AS (SELECT 'rrset' AS table_name, * FROM rrset UNION ALL SELECT 'exp_rrset', * FROM exp_rrset),
tested AS (
    SELECT
        table_name,
        id,
        concat_ws(
            ',',
            if(zone_id IS NULL, 'NO_ZONE', NULL),
            if(zone_id IS NOT NULL AND zone_id NOT IN (SELECT id FROM zones), 'UNKNOWN_ZONE', NULL),
            if(rr_type IS NULL OR rr_type NOT IN (2, 6, 43, 48, 52), 'UNMAPPED_TYPE', NULL),
            if(first_seen IS NULL OR last_seen IS NULL, 'NULL_TIME', NULL),
            if(first_seen <= 0 OR last_seen <= 0, 'ZERO_TIME', NULL),
            if(first_seen > 1567292400 OR last_seen > 1567292400, 'FUTURE_TIME', NULL),
            if(last_seen < first_seen, 'REVERSED_TIMES', NULL)
        ) AS faults
    FROM sets
)
SELECT * FROM tested WHERE faults <> ''
