SELECT event_date AS report_date, language_name, count(DISTINCT repo_id) AS active_repos_number
FROM language_events
GROUP BY ALL
