WITH births AS (
    SELECT repo_id, min(created_at) AS born_at
    FROM flat_events
    WHERE type = 'CreateEvent' AND (document ->> '$.ref_type') = 'repository'
        AND repo_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY repo_id
),
waits AS (
    SELECT born_at, (epoch_us(min(created_at)) - epoch_us(born_at)) / 1e6 AS wait
    FROM births b
    LEFT JOIN flat_events p ON p.repo_id = b.repo_id AND type = 'PushEvent' AND created_at >= born_at
    GROUP BY b.repo_id, born_at
)
SELECT
    date_trunc('month', born_at)::DATE AS month_start,
    count(*) AS new_repos,
    count(wait) AS pushed_repos,
    count(*) FILTER (wait <= 86400) AS pushed_in_day,
    median(wait) AS median_wait_seconds
FROM waits
GROUP BY ALL
