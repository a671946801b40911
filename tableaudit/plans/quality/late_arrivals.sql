WITH stored AS (
    SELECT 'rrset' AS table_name, id, first_seen AS event_time FROM rrset
    UNION ALL SELECT 'rrset_exp_rel', id, seen FROM rrset_exp_rel
),
compared AS (
    SELECT *, max(event_time) OVER earlier AS newest_before
    FROM stored
    WHERE event_time <= 1567292400
    WINDOW earlier AS (PARTITION BY table_name ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, newest_before - event_time AS lag_seconds FROM compared WHERE lag_seconds > 86400
