SELECT id, epoch_ms(seen * 1000) AS seen, set_id, exp_set_id
FROM rrset_exp_rel AS link
WHERE strftime(epoch_ms(link.seen * 1000), '%Y-%m') = '2019-08' AND exp_set_id IS NOT NULL
