WITH active AS (
    SELECT DISTINCT actor_id, date_trunc('week', event_date)::DATE AS active_week
    FROM flat_events
    WHERE actor_id IS NOT NULL AND created_at IS NOT NULL
),
marked AS (
    SELECT
        active_week,
        active_week = min(active_week) OVER (PARTITION BY actor_id) AS is_new,
        (actor_id, active_week - 7) IN (SELECT (actor_id, active_week) FROM active) AS stays,
        (actor_id, active_week + 7) NOT IN (SELECT (actor_id, active_week) FROM active) AS lapses
    FROM active
),
weeks AS (
    SELECT unnest(generate_series(min(active_week), max(active_week), INTERVAL 7 DAY))::DATE
        AS week_start
    FROM active
)
SELECT
    week_start,
    count(active_week) AS active_actors,
    count(*) FILTER (is_new) AS new_actors,
    count(*) FILTER (stays) AS staying_actors,
    count(*) FILTER (NOT is_new AND NOT stays) AS returning_actors,
    (SELECT count(*) FROM marked m WHERE m.lapses AND m.active_week = week_start - 7) AS lapsed_actors
FROM weeks LEFT JOIN marked ON active_week = week_start
GROUP BY week_start
