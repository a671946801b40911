SELECT 'added' AS event, count(*) AS n_sets
FROM rrset
WHERE strftime(epoch_ms(first_seen * 1000), '%Y-%m') = '2018-10'
UNION ALL
SELECT 'updated', count(*)
FROM rrset
WHERE strftime(epoch_ms(last_seen * 1000), '%Y-%m') = '2018-10' AND first_seen <> last_seen
UNION ALL
SELECT 'removed', count(*)
FROM exp_rrset
WHERE strftime(epoch_ms(first_seen * 1000), '%Y-%m') = '2018-10'
