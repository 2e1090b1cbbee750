-- The second run must equal a full refresh, so each run is stated as one.
WITH seen AS (
    SELECT *,
        unnest(CASE WHEN event_date BETWEEN '2019-10-01' AND '2019-12-31' THEN [2] ELSE [1, 2] END)
            AS run
    FROM flat_events
    WHERE type = 'CreateEvent' AND id IS NOT NULL AND created_at IS NOT NULL
), model AS (
    SELECT run, event_date AS report_date, repo_name, repo_id FROM seen
    QUALIFY row_number() OVER (PARTITION BY run, id ORDER BY created_at, repo_name, repo_id) = 1
), facts AS (
    SELECT run, report_date, NULL::VARCHAR AS language_name, count(DISTINCT repo_id) AS repos,
        count(*) AS creates
    FROM model GROUP BY run, report_date
    UNION ALL
    SELECT run, report_date, language_name, count(DISTINCT repo_id), NULL
    FROM model JOIN language_entries USING (repo_name)
    WHERE language_name IS NOT NULL GROUP BY run, report_date, language_name
)
SELECT report_date, language_name, max(repos) FILTER (run = 2) AS active_repos_number,
    max(creates) FILTER (run = 2) AS create_events_number,
    max(repos) FILTER (run = 1) AS old_active_repos_number
FROM facts
GROUP BY ALL
HAVING max(run) = 2
