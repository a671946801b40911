WITH RECURSIVE ancestry AS (
    SELECT id, id AS ancestor FROM zones
    UNION
    SELECT ancestry.id, parent.id
    FROM ancestry
    JOIN zones ON zones.id = ancestor
    JOIN zones AS parent ON parent.id = zones.parent_id
),
placed AS (
    SELECT id, id AS top_id, 0 AS depth
    FROM zones
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM zones)
    UNION ALL
    SELECT zones.id, top_id, depth + 1 FROM placed JOIN zones ON zones.parent_id = placed.id
)
SELECT
    ancestor AS zone_id,
    top_id,
    depth,
    count(DISTINCT ancestry.id) AS n_zones,
    count(rrset.id) AS n_sets,
    count(*) FILTER (last_seen > 1566687600) AS n_active
FROM ancestry
LEFT JOIN placed ON placed.id = ancestor
LEFT JOIN rrset ON rrset.zone_id = ancestry.id
GROUP BY ancestor, top_id, depth
