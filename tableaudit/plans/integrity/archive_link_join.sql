SELECT link.id AS link_id, exp_set_id, set_id, seen, zone_id, rr_type
FROM rrset_exp_rel AS link
JOIN exp_rrset ON exp_rrset.id = exp_set_id
