SELECT
    date_trunc('month', epoch_ms(seen * 1000))::DATE AS month,
    count(*) AS n_rows,
    n_rows - count(DISTINCT (set_id, seen)) AS n_surplus,
    n_surplus / n_rows AS surplus_share
FROM rrset_exp_rel
WHERE set_id IS NOT NULL AND seen IS NOT NULL
GROUP BY month
