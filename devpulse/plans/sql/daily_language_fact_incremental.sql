WITH first_run AS (
    SELECT event_date AS report_date, language_name, count(DISTINCT repo_id) AS active_repos_number
    FROM language_events
    WHERE event_date IS NOT NULL AND loaded_at < TIMESTAMP '2020-01-02'
    GROUP BY ALL
),
marks AS (SELECT coalesce(max(report_date), DATE '1900-01-01') AS mark FROM first_run)
SELECT first_run.* FROM first_run, marks WHERE report_date < mark
UNION ALL
SELECT event_date, language_name, count(DISTINCT repo_id)
FROM flat_events JOIN next_language_entries USING (repo_name), marks
WHERE event_date >= mark AND language_name IS NOT NULL
GROUP BY ALL
