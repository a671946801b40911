SELECT id, zone_id, rr_type, epoch_ms(first_seen * 1000) AS first_seen, epoch_ms(last_seen * 1000) AS last_seen
FROM rrset
WHERE strftime(epoch_ms(rrset.last_seen * 1000), '%Y-%m') = '2019-07' AND rrset.first_seen <> rrset.last_seen
