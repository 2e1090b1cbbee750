SELECT
    loaded_at::DATE AS load_date,
    count(*) AS n_rows,
    count(*) - count(id) AS null_id,
    count(*) - count(created_at) AS null_created_at,
    count(*) - count(type) AS null_type,
    count(*) - count(repo_id) AS null_repo_id,
    count(*) - count(repo_name) AS null_repo_name,
    count(*) - count(actor_id) AS null_actor_id,
    count(id) - count(DISTINCT id) AS repeated_rows,
    count(payload) - count(document) AS bad_payloads,
    count(*) FILTER (loaded_at::DATE - event_date > 1) AS late_rows,
    max(loaded_at::DATE - event_date)::INT AS max_delay_days
FROM flat_events
GROUP BY load_date
