SELECT table_name, zone_id, rr_type, first_seen, count(*) AS n_ids, min(id) AS keep_id, max(last_seen) AS last_seen
FROM (SELECT 'rrset' AS table_name, * FROM rrset UNION ALL SELECT 'exp_rrset', * FROM exp_rrset)
WHERE zone_id IS NOT NULL AND rr_type IS NOT NULL AND first_seen > 0
GROUP BY table_name, zone_id, rr_type, first_seen
HAVING n_ids > 1
