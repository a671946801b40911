WITH counts AS (
    SELECT date_trunc('month', epoch_ms(first_seen * 1000))::DATE AS month, zone_id, count(*) AS n_sets
    FROM (SELECT * FROM rrset UNION ALL SELECT * FROM exp_rrset)
    WHERE first_seen IS NOT NULL AND zone_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    own.month,
    row_number() OVER (PARTITION BY own.month ORDER BY own.n_sets DESC, own.zone_id)::INT AS place,
    own.zone_id,
    own.n_sets,
    own.n_sets / sum(own.n_sets) OVER (PARTITION BY own.month) AS share,
    coalesce(earlier.n_sets, 0) AS previous_sets
FROM counts AS own
LEFT JOIN counts AS earlier ON earlier.zone_id = own.zone_id AND earlier.month = own.month - INTERVAL 1 MONTH
QUALIFY place <= 10
