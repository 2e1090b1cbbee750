-- The source rows, flattened, with times as UTC timestamps and payloads only if they are objects.
SELECT
    id,
    make_timestamp(epoch_us(created_at)) AS created_at,
    type,
    repo.name AS repo_name,
    repo.id AS repo_id,
    org.login AS org_login,
    org.id AS org_id,
    actor.login AS actor_login,
    actor.id AS actor_id,
    make_timestamp(epoch_us(created_at))::DATE AS event_date,
    date_trunc('month', make_timestamp(epoch_us(created_at)))::DATE AS month_start,
    make_timestamp(epoch_us(loaded_at)) AS loaded_at,
    payload,
    CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS document
FROM repo_events
