WITH sets AS (SELECT * FROM rrset UNION ALL SELECT * FROM exp_rrset),
stats AS (
    SELECT * FROM stat_rows
    WHERE id IS NOT NULL AND table_name IN ('zone_stats', 'key_stats', 'nameserver_stats', 'tlsa_stats')
),
counts AS (
    SELECT
        run.*,
        (SELECT count(*) FROM sets WHERE first_seen BETWEEN started AND ended) AS n_sets,
        (SELECT count(*) FROM rrset_exp_rel WHERE seen BETWEEN started AND ended) AS n_sightings,
        (SELECT count(*) FROM stats WHERE crawl_id = run.id) AS n_stat_rows,
        (SELECT count(DISTINCT table_name) FROM stats WHERE crawl_id = run.id) AS n_stats_tables
    FROM run_stats AS run
)
SELECT
    id AS crawl_id,
    n_sets,
    n_sightings,
    n_stat_rows,
    n_stats_tables,
    CASE
        WHEN started IS NULL OR ended IS NULL THEN 'UNFINISHED'
        WHEN n_sets > 0 AND n_stats_tables < 4 THEN 'WARN'
        ELSE 'PASS'
    END AS status
FROM counts
