WITH by_name AS (SELECT * FROM language_events WHERE created_at IS NOT NULL AND repo_id IS NOT NULL),
own_languages AS (
    SELECT DISTINCT repo_id, language_name
    FROM by_name
    QUALIFY rank() OVER (PARTITION BY repo_id ORDER BY created_at DESC, repo_name) = 1
)
SELECT
    event_date AS report_date,
    language_name,
    count(DISTINCT repo_id) FILTER (by_id) AS by_id_repos,
    count(DISTINCT repo_id) FILTER (NOT by_id) AS by_name_repos
FROM (
    SELECT event_date, language_name, repo_id, false AS by_id FROM by_name
    UNION ALL
    SELECT event_date, language_name, repo_id, true FROM flat_events JOIN own_languages USING (repo_id)
)
WHERE event_date IS NOT NULL
GROUP BY ALL
