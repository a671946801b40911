WITH gauge AS (
    SELECT
        date_trunc('month', epoch_ms(ts * 1000))::DATE AS month,
        arg_max(run_id, id) AS run_id,
        arg_max(n_rows, id) AS n_zones
    FROM count_ledger
    WHERE table_name = 'zones'
    GROUP BY month
)
SELECT own.*, own.n_zones - earlier.n_zones AS zone_change
FROM gauge AS own
LEFT JOIN gauge AS earlier ON earlier.month = own.month - INTERVAL 1 MONTH
