WITH listed AS (SELECT repo_name FROM repo_languages WHERE repo_name IS NOT NULL),
repos AS (
    SELECT month_start, repo_id,
        min(CASE
            WHEN repo_name IN (SELECT repo_name FROM language_entries WHERE language_name IS NOT NULL)
                THEN 1
            WHEN repo_name IN (SELECT repo_name FROM listed) THEN 2
            WHEN translate(repo_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') IN (
                SELECT translate(repo_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                FROM listed
            ) THEN 3
            ELSE 4
        END) AS class
    FROM flat_events
    WHERE created_at IS NOT NULL AND repo_id IS NOT NULL
    GROUP BY month_start, repo_id
)
SELECT
    month_start,
    count(*) AS active_repos,
    count(*) FILTER (class = 1) AS "matched",
    count(*) FILTER (class = 2) AS listed_empty,
    count(*) FILTER (class = 3) AS case_only,
    count(*) FILTER (class = 4) AS unlisted,
    "matched" / active_repos AS coverage
FROM repos
GROUP BY month_start
