WITH cells AS (
    SELECT 'rrset' AS source, * FROM (SELECT COLUMNS(*)::VARCHAR FROM rrset)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'exp_rrset' AS source, * FROM (SELECT COLUMNS(*)::VARCHAR FROM exp_rrset)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'payload' AS source, * FROM (SELECT COLUMNS(*)::VARCHAR FROM payload)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'exp_payload' AS source, * FROM (SELECT COLUMNS(*)::VARCHAR FROM exp_payload)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'rrsig' AS source, * FROM (SELECT COLUMNS(*)::VARCHAR FROM rrsig)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'exp_rrsig' AS source, * FROM (SELECT COLUMNS(*)::VARCHAR FROM exp_rrsig)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'rrset_exp_rel' AS source, * FROM (SELECT COLUMNS(*)::VARCHAR FROM rrset_exp_rel)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stat_rows' AS source, * FROM (SELECT COLUMNS(*)::VARCHAR FROM stat_rows)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
measured AS (
    SELECT *, if(column_name IN ('table_name', 'rdata'), length(value), try_cast(value AS BIGINT)) AS measure
    FROM cells
)
SELECT
    source AS table_name,
    column_name,
    count(*) AS n_rows,
    count(*) - count(value) AS n_nulls,
    count(DISTINCT value) AS n_distinct,
    min(measure) AS min_value,
    max(measure) AS max_value
FROM measured
GROUP BY source, column_name
