WITH steps AS (
    SELECT
        repo_id,
        created_at,
        try_cast(document ->> '$.number' AS BIGINT) AS number,
        document ->> '$.action' AS action,
        (document ->> '$.pull_request.merged') = 'true' AS merged
    FROM flat_events
    WHERE type = 'PullRequestEvent' AND repo_id IS NOT NULL AND created_at IS NOT NULL
        AND json_type(document, '$.number') IN ('BIGINT', 'UBIGINT')
        AND coalesce(json_type(document, '$.pull_request'), 'NULL') IN ('NULL', 'OBJECT')
        AND coalesce(json_type(document, '$.pull_request.merged'), 'NULL') IN ('NULL', 'BOOLEAN')
),
opened AS (
    SELECT repo_id, number, min(created_at) AS opened_at
    FROM steps
    WHERE action = 'opened' AND number IS NOT NULL
    GROUP BY ALL
),
requests AS (
    SELECT o.repo_id, o.number, opened_at, min(created_at) AS closed_at, bool_or(merged) AS merged
    FROM opened o
    LEFT JOIN steps s
        ON s.repo_id = o.repo_id AND s.number = o.number
        AND action = 'closed' AND created_at >= opened_at
    GROUP BY ALL
)
SELECT
    date_trunc('month', opened_at)::DATE AS month_start,
    count(*) AS n_opened,
    count(*) FILTER (merged) AS n_merged,
    count(closed_at) - count(*) FILTER (merged) AS n_rejected,
    count(*) - count(closed_at) AS n_open,
    median(epoch_us(closed_at) - epoch_us(opened_at)) / 3600e6 AS median_hours_to_close
FROM requests
GROUP BY ALL
