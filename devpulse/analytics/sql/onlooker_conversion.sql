WITH actions AS (
    SELECT actor_id, repo_id, type, created_at
    FROM flat_events
    ANTI JOIN bots USING (actor_id)
    WHERE actor_id IS NOT NULL AND repo_id IS NOT NULL AND created_at IS NOT NULL
),
noticed AS (
    SELECT actor_id, repo_id, min(created_at) AS noticed_at
    FROM actions
    WHERE type IN ('WatchEvent', 'ForkEvent')
    GROUP BY ALL
),
worked AS (
    SELECT actor_id, repo_id, min(created_at) AS worked_at
    FROM actions
    WHERE type IN ('CreateEvent', 'PushEvent', 'PullRequestEvent')
    GROUP BY ALL
)
SELECT
    date_trunc('month', noticed_at)::DATE AS month_start,
    count(*) AS n_onlookers,
    count(worked_at) AS n_joined,
    count(worked_at) / count(*) AS conversion
FROM noticed
LEFT JOIN worked USING (actor_id, repo_id)
WHERE worked_at IS NULL OR worked_at > noticed_at
GROUP BY ALL
