SELECT
    type || '_' || strftime(file_date, '%Y%m%d') || '.json.gz' AS pack_name,
    id,
    created_at,
    j ->> '$.repo.url' AS repo_url,
    j ->> '$.payload.ref' AS payload_ref,
    CASE WHEN json_type(j, '$.payload.commits') = 'ARRAY'
        THEN json_array_length(j, '$.payload.commits')::INT
    END AS n_commits
FROM valid_lines
WHERE type IN ('CreateEvent', 'PushEvent')
