WITH uses AS (
    SELECT DISTINCT
        month_start,
        language_name,
        actor_id,
        month_start = min(month_start) OVER (PARTITION BY actor_id, language_name) AS first_time,
        month_start = min(month_start) OVER (PARTITION BY actor_id) AS newcomer
    FROM language_events
    WHERE type IN ('CreateEvent', 'PushEvent') AND created_at IS NOT NULL AND actor_id IS NOT NULL
)
SELECT
    month_start,
    language_name,
    count(*) AS active_actors,
    count(*) FILTER (first_time) AS first_time_actors,
    count(*) FILTER (newcomer) AS newcomers,
    count(*) FILTER (first_time AND NOT newcomer) AS branching_out
FROM uses
GROUP BY ALL
