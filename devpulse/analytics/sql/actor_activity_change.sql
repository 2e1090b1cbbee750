WITH days AS (
    SELECT DISTINCT actor_id, event_date - DATE '2020-03-11' AS n
    FROM flat_events
    WHERE actor_id IS NOT NULL AND event_date - DATE '2020-03-11' BETWEEN -84 AND 83
),
streaks AS (
    SELECT actor_id, n >= 0 AS is_after, count(*) AS length
    FROM (SELECT *, n - row_number() OVER (PARTITION BY actor_id ORDER BY n) AS streak FROM days)
    GROUP BY actor_id, is_after, streak
)
SELECT
    actor_id,
    sum(if(is_after, 0, length))::INT AS days_before,
    sum(if(is_after, length, 0))::INT AS days_after,
    max(if(is_after, 0, length))::INT AS streak_before,
    max(if(is_after, length, 0))::INT AS streak_after,
    CASE
        WHEN days_before = 0 THEN 'started'
        WHEN days_after = 0 THEN 'stopped'
        WHEN days_after > days_before THEN 'more'
        WHEN days_after < days_before THEN 'less'
        ELSE 'same'
    END AS trend
FROM streaks
GROUP BY actor_id
