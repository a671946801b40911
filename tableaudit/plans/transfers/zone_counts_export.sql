SELECT zone_id, count(*) AS n_sets, coalesce('"' || zone_id || '"', '\N') || ',"' || n_sets || '"' AS line
FROM rrset
GROUP BY zone_id
