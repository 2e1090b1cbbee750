WITH marked AS (
    SELECT id, loaded_at, loaded_at = min(loaded_at) OVER (PARTITION BY id) AS is_new
    FROM flat_events
    WHERE id IS NOT NULL
),
loads AS (
    SELECT loaded_at, count(DISTINCT id) AS n_ids, count(DISTINCT id) FILTER (is_new) AS new_ids
    FROM marked
    GROUP BY ALL
)
SELECT *, CASE new_ids WHEN n_ids THEN 'fresh' WHEN 0 THEN 'reload' ELSE 'overlap' END AS verdict
FROM loads
