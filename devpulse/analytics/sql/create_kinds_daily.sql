SELECT
    event_date AS report_date,
    if(given IN ('repository', 'branch', 'tag'), given, 'unknown') AS ref_type,
    count(DISTINCT id) AS n_events,
    count(DISTINCT repo_id) AS n_repos,
    count(DISTINCT actor_id) AS n_actors
FROM (SELECT *, document ->> '$.ref_type' AS given FROM flat_events)
WHERE type = 'CreateEvent' AND id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
