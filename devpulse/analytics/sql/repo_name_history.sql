WITH instants AS (
    SELECT repo_id, created_at, min(repo_name) AS repo_name
    FROM flat_events
    WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL AND created_at IS NOT NULL
    GROUP BY repo_id, created_at
),
changes AS (
    SELECT * FROM instants
    QUALIFY repo_name IS DISTINCT FROM lag(repo_name) OVER (PARTITION BY repo_id ORDER BY created_at)
)
SELECT repo_id, (row_number() OVER history)::INT AS version, repo_name, created_at AS valid_from,
    lead(created_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY repo_id ORDER BY created_at)
