SELECT
    week_start,
    language_name,
    count(DISTINCT repo_id) FILTER (back = 0) AS active_repos,
    count(DISTINCT repo_id) FILTER (back = 364) AS prior_repos,
    active_repos / nullif(prior_repos, 0) AS ratio
FROM (
    SELECT *, date_trunc('week', event_date)::DATE + back AS week_start
    FROM language_events, (VALUES (0), (364)) shifts(back)
)
WHERE repo_id IS NOT NULL AND week_start BETWEEN DATE '2020-01-06' AND DATE '2020-06-01'
GROUP BY week_start, language_name
