SELECT file_date, id, created_at, type, repo_name, repo_id,
    CASE WHEN json_type(wide, '$.repo.url') = 'VARCHAR' THEN wide ->> '$.repo.url' END AS repo_url,
    CASE WHEN json_type(wide, '$.public') = 'BOOLEAN' THEN (wide ->> '$.public') = 'true' END
        AS is_public,
    CASE WHEN json_type(wide, '$.via') = 'VARCHAR' THEN wide ->> '$.via' END AS via
FROM (SELECT *, CASE WHEN file_date >= '2020-06-11' THEN j END AS wide FROM valid_lines)
