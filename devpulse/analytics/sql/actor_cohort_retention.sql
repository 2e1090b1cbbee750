WITH people AS (
    SELECT DISTINCT actor_id, month_start, min(month_start) OVER (PARTITION BY actor_id) AS cohort_month
    FROM flat_events ANTI JOIN bots USING (actor_id)
    WHERE actor_id IS NOT NULL AND created_at IS NOT NULL
),
spans AS (
    SELECT *, unnest(generate_series(
        0, date_diff('month', cohort_month, (SELECT max(month_start) FROM people))
    ))::INT AS months_since
    FROM people
)
SELECT
    cohort_month,
    months_since,
    count(DISTINCT actor_id) AS cohort_size,
    count(*) FILTER (date_diff('month', cohort_month, month_start) = months_since) AS active_actors,
    active_actors / cohort_size AS retention
FROM spans
GROUP BY cohort_month, months_since
