WITH sets AS (SELECT * FROM rrset UNION ALL SELECT * FROM exp_rrset),
totals AS (
    SELECT
        run_id,
        arg_max(ts, id) FILTER (table_name = 'rrset') AS to_ts,
        arg_max(n_rows, id) FILTER (table_name = 'rrset')
            + arg_max(n_rows, id) FILTER (table_name = 'exp_rrset') AS total
    FROM count_ledger
    GROUP BY run_id
    HAVING total IS NOT NULL
),
steps AS (
    SELECT run_id, lag(to_ts) OVER runs AS from_ts, to_ts, total - lag(total) OVER runs AS ledger_inserts
    FROM totals
    WINDOW runs AS (ORDER BY run_id)
),
compared AS (
    SELECT *, (SELECT count(*) FROM sets WHERE first_seen > from_ts AND first_seen <= to_ts) AS observed_inserts
    FROM steps
    WHERE from_ts IS NOT NULL
)
SELECT *, ledger_inserts - observed_inserts AS difference FROM compared
