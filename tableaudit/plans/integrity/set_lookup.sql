WITH sightings AS (SELECT * FROM rrset_exp_rel WHERE epoch_ms(seen * 1000)::DATE = '2019-07-16'),
wanted AS (
    SELECT 'rrset' AS table_name, set_id AS id FROM sightings WHERE set_id IS NOT NULL
    UNION SELECT 'exp_rrset', exp_set_id FROM sightings WHERE exp_set_id IS NOT NULL
),
sets AS (SELECT 'rrset' AS table_name, * FROM rrset UNION ALL SELECT 'exp_rrset', * FROM exp_rrset)
SELECT wanted.*, sets.id IS NOT NULL AS found, rr_type
FROM wanted
LEFT JOIN sets ON sets.table_name = wanted.table_name AND sets.id = wanted.id
