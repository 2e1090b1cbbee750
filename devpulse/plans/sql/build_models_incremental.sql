WITH seen AS (
    SELECT run, event_date AS report_date, repo_name, repo_id
    FROM flat_events, (VALUES (1), (2)) runs(run)
    WHERE type = 'CreateEvent' AND id IS NOT NULL AND created_at IS NOT NULL
        AND (run = 2 OR loaded_at < TIMESTAMP '2020-01-02')
    QUALIFY row_number() OVER (PARTITION BY run, id ORDER BY created_at, repo_name, repo_id) = 1
),
model_mark AS (SELECT coalesce(max(report_date), DATE '1900-01-01') AS mark FROM seen WHERE run = 1),
models AS (
    SELECT * FROM seen WHERE run = 1
    UNION ALL
    SELECT 2, report_date, repo_name, repo_id
    FROM seen, model_mark
    WHERE run = if(report_date < mark, 1, 2)
),
facts AS (
    SELECT run, report_date, NULL::VARCHAR AS language_name,
        count(DISTINCT repo_id) AS active_repos_number, count(*) AS create_events_number
    FROM models
    GROUP BY run, report_date
    UNION ALL
    SELECT run, report_date, language_name, count(DISTINCT repo_id), NULL
    FROM models JOIN language_entries USING (repo_name)
    WHERE language_name IS NOT NULL
    GROUP BY run, report_date, language_name
)
SELECT * EXCLUDE (run)
FROM facts
QUALIFY run = if(
    report_date < coalesce(
        max(report_date) FILTER (run = 1) OVER (PARTITION BY language_name IS NULL),
        DATE '1900-01-01'
    ),
    1,
    2
)
