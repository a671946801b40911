SELECT
    id,
    run_id,
    table_name,
    epoch_ms(ts * 1000) AS counted_at,
    n_rows,
    EXISTS (
        FROM count_ledger AS later
        WHERE later.run_id = entry.run_id AND later.table_name = entry.table_name AND later.id > entry.id
    ) AS superseded
FROM count_ledger AS entry
