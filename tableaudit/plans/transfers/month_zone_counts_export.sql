SELECT zone_id, count(*) AS n_sets, coalesce('"' || zone_id || '"', '\N') || ',"' || n_sets || '"' AS line
FROM rrset
WHERE strftime(epoch_ms(first_seen * 1000), '%Y-%m') = '2017-06'
GROUP BY zone_id
