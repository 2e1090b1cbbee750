WITH pauses AS (
    SELECT *, lag(created_at) OVER (PARTITION BY actor_id ORDER BY created_at) AS previous_at
    FROM flat_events
    WHERE actor_id IS NOT NULL AND created_at IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (created_at > previous_at + INTERVAL 30 MINUTE)
            OVER (PARTITION BY actor_id ORDER BY created_at) AS session_no
    FROM pauses
)
SELECT actor_id, min(created_at) AS session_start, max(created_at) AS session_end,
    count(DISTINCT id) AS n_events, count(DISTINCT repo_id) AS n_repos
FROM numbered
GROUP BY actor_id, session_no
