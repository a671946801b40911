WITH ids AS (
    SELECT 'rrset' AS table_name, id FROM rrset
    UNION ALL SELECT 'exp_rrset', id FROM exp_rrset
    UNION ALL SELECT 'rrset_exp_rel', id FROM rrset_exp_rel
),
steps AS (SELECT *, lag(id) OVER (PARTITION BY table_name ORDER BY id) AS previous_id FROM ids)
SELECT table_name, previous_id + 1 AS gap_start, id - 1 AS gap_end, id - previous_id - 1 AS n_missing
FROM steps
WHERE id - previous_id > 1
