-- Each language's active repositories on every day that has any event.
SELECT language_name, event_date, count(DISTINCT repo_id) AS repos
FROM (SELECT DISTINCT language_name FROM language_events WHERE event_date IS NOT NULL)
CROSS JOIN (SELECT DISTINCT event_date FROM flat_events WHERE event_date IS NOT NULL)
LEFT JOIN language_events USING (language_name, event_date)
GROUP BY ALL
