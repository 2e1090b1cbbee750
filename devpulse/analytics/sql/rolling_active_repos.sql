WITH active AS (
    SELECT DISTINCT repo_id, event_date
    FROM flat_events
    WHERE repo_id IS NOT NULL AND created_at IS NOT NULL
),
days AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
        AS report_date
    FROM active
)
SELECT
    report_date,
    count(DISTINCT repo_id) FILTER (event_date = report_date) AS repos_1d,
    count(DISTINCT repo_id) FILTER (event_date > report_date - 7) AS repos_7d,
    count(DISTINCT repo_id) AS repos_28d,
    repos_1d / nullif(repos_28d, 0) AS stickiness
FROM days LEFT JOIN active ON event_date BETWEEN report_date - 27 AND report_date
GROUP BY report_date
