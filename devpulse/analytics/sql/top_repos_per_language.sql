SELECT
    month_start,
    language_name,
    row_number() OVER (
        PARTITION BY month_start, language_name
        ORDER BY count(DISTINCT actor_id) DESC, count(DISTINCT id) DESC, repo_id
    )::INT AS repo_rank,
    repo_id,
    min(repo_name) AS repo_name,
    count(DISTINCT actor_id) AS n_actors,
    count(DISTINCT id) AS n_events
FROM language_events
WHERE created_at IS NOT NULL AND repo_id IS NOT NULL
GROUP BY month_start, language_name, repo_id
QUALIFY repo_rank <= 10
