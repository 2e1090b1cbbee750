WITH facts AS (
    SELECT
        event_date AS report_date,
        count(DISTINCT repo_id) AS active_repos_number,
        count(*) FILTER (type = 'CreateEvent') AS create_events_number,
        run AS written_by_run
    FROM flat_events,
        (VALUES (1, TIMESTAMP '2020-01-02'), (2, TIMESTAMP '2020-04-01'), (3, NULL)) r(run, run_at)
    WHERE event_date >= DATE '1900-01-01' AND (run_at IS NULL OR loaded_at < run_at)
    GROUP BY ALL
)
SELECT *
FROM facts f
WHERE NOT EXISTS (
    SELECT 1 FROM facts e WHERE e.written_by_run < f.written_by_run AND e.report_date > f.report_date
)
QUALIFY written_by_run = max(written_by_run) OVER (PARTITION BY report_date)
