WITH top_level AS (
    SELECT line_id, file_date, e.key AS field, e.type AS kind, e.value
    FROM checked_lines, json_each(j) e
    QUALIFY row_number() OVER (PARTITION BY line_id, e.key ORDER BY e.id DESC) = 1
),
nested AS (
    SELECT line_id, file_date, field || '.' || e.key, e.type, e.value
    FROM (SELECT * FROM top_level WHERE field IN ('repo', 'org', 'actor') AND kind = 'OBJECT') t,
        json_each(t.value) e
    QUALIFY row_number() OVER (PARTITION BY line_id, field, e.key ORDER BY e.id DESC) = 1
)
SELECT
    file_date,
    field,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_kind,
    count(DISTINCT line_id) AS n_lines,
    field IN (
        'id', 'type', 'created_at', 'repo', 'org', 'actor',
        'repo.id', 'repo.name', 'org.id', 'org.login', 'actor.id', 'actor.login'
    ) AS in_schema
FROM (SELECT * FROM top_level UNION ALL SELECT * FROM nested)
GROUP BY ALL
