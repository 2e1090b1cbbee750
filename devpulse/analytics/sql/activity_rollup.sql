SELECT
    grain,
    date_trunc(grain, created_at)::DATE AS period_start,
    language_name,
    count(DISTINCT repo_id) AS active_repos,
    count(DISTINCT actor_id) AS active_actors,
    count(DISTINCT id) AS n_events
FROM (SELECT * FROM language_events UNION ALL BY NAME SELECT * FROM flat_events),
    (VALUES ('month'), ('quarter'), ('year')) grains(grain)
WHERE created_at IS NOT NULL
GROUP BY ALL
