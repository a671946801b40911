SELECT
    date_trunc('month', epoch_ms(first_seen * 1000))::DATE AS month,
    zone_id,
    count(*) AS n_sets,
    epoch_ms(min(first_seen) * 1000) AS earliest
FROM rrset
WHERE first_seen IS NOT NULL
GROUP BY month, zone_id
