WITH texts AS (
    SELECT line AS text, NULL::BIGINT AS id FROM hopper_lines
    UNION ALL SELECT name, id FROM zones WHERE name IS NOT NULL
),
folded AS (
    SELECT
        id,
        translate(
            trim(split_part(text, chr(9), 1), ' ' || chr(13)),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS text
    FROM texts
),
names AS (
    SELECT
        if(ends_with(text, '.'), text, text || '.') AS name,
        length(name) <= 254 AND regexp_full_match(name, '([a-z0-9_-]{1,63}\.)+') AS is_valid,
        count(*) FILTER (id IS NULL) AS n_lines,
        min(id) AS lowest_id
    FROM folded
    GROUP BY ALL
)
SELECT
    name,
    n_lines,
    CASE WHEN NOT is_valid THEN 'INVALID' WHEN lowest_id IS NULL THEN 'NEW' ELSE 'KNOWN' END AS status,
    if(is_valid, lowest_id, NULL) AS zone_id
FROM names
WHERE n_lines > 0
