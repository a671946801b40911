WITH months AS (SELECT range::DATE AS month FROM range(DATE '2017-05-01', DATE '2019-09-01', INTERVAL 1 MONTH)),
links AS (SELECT date_trunc('month', epoch_ms(seen * 1000))::DATE AS seen_in, exp_set_id FROM rrset_exp_rel)
SELECT
    month,
    count(*) FILTER (seen_in = month) AS n_rows,
    count(exp_set_id) FILTER (seen_in = month) AS n_linked,
    count(exp_set_id) AS n_linked_any_year,
    if(n_linked_any_year = 0, 'FAIL', 'PASS') AS status,
    if(n_linked = 0, 'FAIL', 'PASS') AS strict_status
FROM months
LEFT JOIN links ON month(seen_in) = month(month) AND seen_in <= month
GROUP BY month
