WITH pushes AS (
    SELECT event_date AS report_date, id, repo_id, document
    FROM flat_events
    WHERE type = 'PushEvent' AND id IS NOT NULL AND created_at IS NOT NULL AND repo_id IS NOT NULL
),
commits AS (
    SELECT DISTINCT report_date, repo_id, sha, min(report_date) OVER (PARTITION BY repo_id, sha) AS first_day
    FROM (SELECT *, unnest(json_extract(document, '$.commits[*].sha')) AS sha FROM pushes)
    WHERE json_type(sha) = 'VARCHAR'
)
SELECT
    report_date,
    count(DISTINCT id) AS n_pushes,
    count(DISTINCT repo_id) AS n_repos,
    (SELECT count(*) FROM commits c WHERE c.report_date = p.report_date) AS n_commits,
    (SELECT count(*) FROM commits c WHERE c.report_date = p.report_date AND first_day = c.report_date)
        AS new_commits
FROM pushes p
GROUP BY report_date
