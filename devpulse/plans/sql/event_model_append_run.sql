WITH first_run AS (SELECT * FROM flat_events WHERE loaded_at < TIMESTAMP '2020-01-02'),
marks AS (SELECT coalesce(max(event_date), DATE '1900-01-01') AS mark FROM first_run)
SELECT
    event_date,
    count(*) FILTER (run = 1) AS rows_before,
    count(*) FILTER (run = 2) AS rows_appended,
    count(*) AS rows_after,
    count(DISTINCT id) AS n_ids
FROM (
    SELECT 1 AS run, event_date, id FROM first_run
    UNION ALL
    SELECT 2, event_date, id FROM flat_events, marks WHERE event_date >= mark
)
GROUP BY ALL
