WITH children AS (
    SELECT table_name, id, set_id, rdata FROM payload WHERE table_name IN ('rr', 'dnskey', 'ds', 'tlsa')
    UNION ALL SELECT table_name, id, set_id, rdata FROM exp_payload
        WHERE table_name IN ('exp_rr', 'exp_dnskey', 'exp_ds', 'exp_tlsa')
    UNION ALL SELECT 'rrsig', id, set_id, rdata FROM rrsig
    UNION ALL SELECT 'exp_rrsig', id, set_id, rdata FROM exp_rrsig
)
SELECT table_name, set_id, rdata, count(*) AS n_rows, count(DISTINCT id) AS n_ids, min(id) AS keep_id
FROM children
WHERE set_id IS NOT NULL
GROUP BY table_name, set_id, rdata
HAVING count(*) > 1
