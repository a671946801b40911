WITH months AS (SELECT range::DATE AS month FROM range(DATE '2017-05-01', DATE '2019-09-01', INTERVAL 1 MONTH))
SELECT
    month,
    count(id) AS n_sets,
    count(*) FILTER (first_seen <> last_seen) AS n_changed,
    if(n_sets = n_changed, 'PASS', 'WARN') AS status
FROM months
LEFT JOIN exp_rrset ON date_trunc('month', epoch_ms(last_seen * 1000)) = month
GROUP BY month
