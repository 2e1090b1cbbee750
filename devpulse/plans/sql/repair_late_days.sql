SELECT
    event_date AS report_date,
    count(DISTINCT repo_id) AS active_repos_number,
    count(*) FILTER (type = 'CreateEvent') AS create_events_number,
    max(loaded_at) >= TIMESTAMP '2020-01-02' AS recomputed,
    CASE WHEN min(loaded_at) < TIMESTAMP '2020-01-02'
        THEN count(DISTINCT repo_id) FILTER (loaded_at < TIMESTAMP '2020-01-02')
    END AS old_active_repos_number
FROM flat_events
WHERE event_date IS NOT NULL
GROUP BY event_date
