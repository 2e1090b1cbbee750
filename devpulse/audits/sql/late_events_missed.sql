WITH marks AS (
    SELECT loaded_at,
        max(max(event_date)) OVER (
            ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS mark
    FROM flat_events
    GROUP BY loaded_at
),
judged AS (
    SELECT *, coalesce(event_date < mark, false) AS missed
    FROM flat_events JOIN marks USING (loaded_at)
)
SELECT
    event_date,
    count(*) AS total_rows,
    count(*) FILTER (missed) AS missed_rows,
    count(DISTINCT id) - count(DISTINCT id) FILTER (NOT missed) AS lost_ids,
    max(mark - event_date)::INT AS max_days_behind
FROM judged
GROUP BY event_date
HAVING missed_rows > 0
