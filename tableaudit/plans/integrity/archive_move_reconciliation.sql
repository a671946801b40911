WITH ids AS (SELECT id AS set_id FROM rrset UNION SELECT set_id FROM rrset_exp_rel WHERE set_id IS NOT NULL),
stories AS (
    SELECT
        set_id,
        set_id IN (SELECT id FROM rrset) AS is_live,
        count(link.id) AS n_links,
        count(DISTINCT exp_rrset.id) AS n_archived
    FROM ids
    LEFT JOIN rrset_exp_rel AS link USING (set_id)
    LEFT JOIN exp_rrset ON exp_rrset.id = exp_set_id
    GROUP BY set_id
)
SELECT
    *,
    CASE
        WHEN n_links = 0 THEN 'NEVER_SIGHTED'
        WHEN NOT is_live AND n_archived = 0 THEN 'LOST'
        WHEN is_live AND n_archived > 0 THEN 'STILL_LIVE'
        WHEN n_archived > 1 THEN 'MANY_ARCHIVES'
    END AS problem
FROM stories
WHERE problem IS NOT NULL
