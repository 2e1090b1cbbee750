WITH source AS (
    SELECT * FROM flat_events WHERE type = 'CreateEvent' AND id IS NOT NULL AND created_at IS NOT NULL
),
repeats AS (SELECT count(*) AS n_ids FROM (SELECT id FROM source GROUP BY id HAVING count(*) > 1)),
model AS (
    SELECT * FROM source
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at, repo_name) = 1
),
nodes(node, n) AS (
    SELECT 'source_test', 0
    UNION ALL SELECT 'model_test', 0
    UNION ALL SELECT 'event_model', count(*) FROM model
    UNION ALL SELECT 'language_model', count(*) FROM language_entries
    UNION ALL SELECT 'activity_fact', count(DISTINCT event_date) FROM model
    UNION ALL SELECT 'language_fact', count(DISTINCT (event_date, language_name))
        FROM model JOIN language_entries USING (repo_name) WHERE language_name IS NOT NULL
),
first_attempt AS (
    SELECT *,
        CASE
            WHEN n_ids = 0 OR node = 'language_model' THEN 'ok'
            WHEN node = 'source_test' THEN 'failed'
            ELSE 'skipped'
        END AS status
    FROM nodes, repeats
)
SELECT 1 AS attempt, node, status,
    CASE status WHEN 'ok' THEN n WHEN 'failed' THEN n_ids END AS n_rows
FROM first_attempt
UNION ALL
SELECT 2, node, if(status = 'ok', 'reused', 'ok'), n FROM first_attempt
