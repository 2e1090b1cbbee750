SELECT
    id,
    count(*) AS n_records,
    count(DISTINCT loaded_at) AS n_loads,
    count(DISTINCT (created_at, type, repo_name, repo_id, org_login, org_id, actor_login, actor_id))
        AS n_versions
FROM flat_events
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
