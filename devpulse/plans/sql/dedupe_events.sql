SELECT id, created_at, type, repo_name, repo_id, org_login, org_id, actor_login, actor_id
FROM flat_events
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY created_at, type, repo_name, repo_id, org_login, org_id, actor_login, actor_id
) = 1
