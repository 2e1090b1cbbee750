WITH arrivals AS (
    SELECT id, event_date, (min(loaded_at)::DATE - event_date)::INT AS delay_days
    FROM flat_events
    WHERE id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY id, event_date
)
SELECT
    delay_days,
    count(*) AS n_events,
    sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER () AS share_arrived
FROM arrivals
GROUP BY delay_days
