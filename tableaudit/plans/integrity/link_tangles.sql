WITH RECURSIVE ties AS (
    SELECT set_id, exp_set_id, count(*) AS n_links
    FROM rrset_exp_rel
    WHERE set_id IS NOT NULL AND exp_set_id IS NOT NULL
    GROUP BY ALL
),
neighbours AS (
    SELECT DISTINCT one.exp_set_id AS here, other.exp_set_id AS there
    FROM ties AS one
    JOIN ties AS other USING (set_id)
),
reachable AS (
    SELECT here, there FROM neighbours
    UNION
    SELECT reachable.here, neighbours.there FROM reachable JOIN neighbours ON neighbours.here = reachable.there
),
labels AS (SELECT here AS exp_set_id, min(there) AS min_exp_set_id FROM reachable GROUP BY here)
SELECT
    min_exp_set_id,
    min(set_id) AS min_set_id,
    count(DISTINCT set_id) AS n_live_ids,
    count(DISTINCT exp_set_id) AS n_archive_ids,
    sum(n_links)::BIGINT AS n_links
FROM ties
JOIN labels USING (exp_set_id)
GROUP BY min_exp_set_id
HAVING n_live_ids + n_archive_ids > 2
