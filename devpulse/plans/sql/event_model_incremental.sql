WITH first_run AS (SELECT * FROM flat_events WHERE loaded_at < TIMESTAMP '2020-01-02'),
marks AS (SELECT coalesce(max(event_date), DATE '1900-01-01') AS mark FROM first_run)
SELECT id, created_at, type, repo_name, repo_id, org_login, org_id, actor_login, actor_id
FROM (
    SELECT * FROM first_run, marks WHERE event_date IS NULL OR event_date < mark
    UNION ALL
    SELECT * FROM flat_events, marks WHERE event_date >= mark
)
