WITH entries AS (SELECT run_id, table_name, arg_max(n_rows, id) AS n_rows FROM count_ledger GROUP BY ALL),
runs AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id
    FROM (SELECT DISTINCT run_id FROM count_ledger)
),
deltas AS (
    SELECT own.run_id, own.table_name, own.n_rows - earlier.n_rows AS delta
    FROM entries AS own
    JOIN runs ON runs.run_id = own.run_id
    JOIN entries AS earlier ON earlier.run_id = previous_run_id AND earlier.table_name = own.table_name
),
histories AS (
    SELECT *, list(delta::DOUBLE) OVER latest AS earlier, median(delta::DOUBLE) OVER latest AS median_delta
    FROM deltas
    WINDOW latest AS (PARTITION BY table_name ORDER BY run_id ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
),
spreads AS (
    SELECT * EXCLUDE (earlier), list_median([abs(value - median_delta) FOR value IN earlier]) AS mad
    FROM histories
    WHERE len(earlier) = 30
)
SELECT *, (delta - median_delta) / greatest(mad, 1) AS score FROM spreads WHERE abs(score) > 6
