SELECT
    j ->> '$.id' AS id,
    created_at,
    j ->> '$.type' AS type,
    j ->> '$.repo.name' AS repo_name,
    try_cast(j ->> '$.repo.id' AS BIGINT) AS repo_id,
    j ->> '$.org.login' AS org_login,
    try_cast(j ->> '$.org.id' AS BIGINT) AS org_id,
    j ->> '$.actor.login' AS actor_login,
    try_cast(j ->> '$.actor.id' AS BIGINT) AS actor_id,
    created_at::DATE AS event_date,
    line_id,
    file_name,
    file_date,
    file_hour,
    j
FROM checked_lines
WHERE reason IS NULL
