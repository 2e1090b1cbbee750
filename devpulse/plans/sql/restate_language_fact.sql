SELECT
    event_date AS report_date,
    language_name,
    count(DISTINCT repo_id) FILTER (NOT is_next) AS old_repos,
    count(DISTINCT repo_id) FILTER (is_next) AS new_repos,
    new_repos - old_repos AS difference
FROM flat_events
JOIN (
    SELECT *, false AS is_next FROM language_entries
    UNION ALL
    SELECT *, true FROM next_language_entries
) USING (repo_name)
WHERE event_date IS NOT NULL AND language_name IS NOT NULL
GROUP BY event_date, language_name
HAVING difference <> 0
