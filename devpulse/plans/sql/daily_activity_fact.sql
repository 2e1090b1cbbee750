SELECT
    event_date AS report_date,
    count(DISTINCT repo_id) AS active_repos_number,
    count(*) FILTER (type = 'CreateEvent') AS create_events_number
FROM flat_events
GROUP BY ALL
