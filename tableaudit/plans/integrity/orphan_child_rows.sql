WITH children AS (
    SELECT table_name, id, set_id, rdata FROM payload WHERE table_name IN ('rr', 'dnskey', 'ds', 'tlsa')
    UNION ALL SELECT table_name, id, set_id, rdata FROM exp_payload
        WHERE table_name IN ('exp_rr', 'exp_dnskey', 'exp_ds', 'exp_tlsa')
    UNION ALL SELECT 'rrsig', id, set_id, rdata FROM rrsig
    UNION ALL SELECT 'exp_rrsig', id, set_id, rdata FROM exp_rrsig
)
SELECT table_name, set_id, count(*) AS n_rows, min(id) AS min_id
FROM children
WHERE NOT if(
    starts_with(table_name, 'exp_'),
    EXISTS (FROM exp_rrset WHERE exp_rrset.id = set_id),
    EXISTS (FROM rrset WHERE rrset.id = set_id)
)
GROUP BY table_name, set_id
