WITH people AS (
    SELECT * FROM flat_events ANTI JOIN bots USING (actor_id) WHERE actor_id IS NOT NULL
),
cells AS (
    SELECT
        d::INT AS weekday,
        h::INT AS hour_of_day,
        count(DISTINCT id) FILTER (event_date < DATE '2020-03-11') AS events_before,
        count(DISTINCT id) FILTER (event_date >= DATE '2020-03-11') AS events_after
    FROM range(1, 8) days(d)
    CROSS JOIN range(24) hours(h)
    LEFT JOIN people ON isodow(created_at) = d AND hour(created_at) = h
    GROUP BY ALL
)
SELECT
    *,
    events_before / nullif(sum(events_before) OVER (), 0) AS share_before,
    events_after / nullif(sum(events_after) OVER (), 0) AS share_after,
    share_after / nullif(share_before, 0) AS lift
FROM cells
