SELECT * FROM exp_rrset WHERE NOT EXISTS (FROM rrset_exp_rel WHERE exp_set_id = exp_rrset.id)
