WITH changes AS (
    SELECT DISTINCT repo_id, document ->> '$.ref' AS branch, created_at, type
    FROM flat_events
    WHERE type IN ('CreateEvent', 'DeleteEvent') AND created_at IS NOT NULL AND repo_id IS NOT NULL
        AND (document ->> '$.ref_type') = 'branch' AND json_type(document, '$.ref') = 'VARCHAR'
), effective AS (
    SELECT * FROM changes
    WINDOW in_order AS (PARTITION BY repo_id, branch ORDER BY created_at, type)
    QUALIFY type <> lag(type, 1, 'DeleteEvent') OVER in_order
)
SELECT repo_id, branch, ((row_number() OVER in_order + 1) // 2)::INT AS life_no,
    created_at AS born_at, lead(created_at) OVER in_order AS deleted_at,
    (epoch_us(deleted_at) - epoch_us(born_at)) / 1e6 AS lifetime_seconds
FROM effective
WINDOW in_order AS (PARTITION BY repo_id, branch ORDER BY created_at, type)
QUALIFY type = 'CreateEvent'
