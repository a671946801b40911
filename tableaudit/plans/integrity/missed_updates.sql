SELECT rrset.id, zone_id, last_seen, max(seen) AS last_sighting, last_sighting - last_seen AS seconds_behind
FROM rrset
JOIN rrset_exp_rel ON set_id = rrset.id
WHERE seen > last_seen OR (last_seen IS NULL AND seen IS NOT NULL)
GROUP BY rrset.id, zone_id, last_seen
