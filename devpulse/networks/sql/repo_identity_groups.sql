WITH RECURSIVE names AS (
    SELECT DISTINCT repo_id, repo_name
    FROM flat_events
    WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL
),
reach(repo_id, other_id) AS (
    SELECT repo_id, repo_id FROM names
    UNION
    SELECT reach.repo_id, b.repo_id
    FROM reach JOIN names a ON a.repo_id = other_id JOIN names b USING (repo_name)
),
members AS (SELECT repo_id, min(other_id) AS group_id FROM reach GROUP BY repo_id),
sizes AS (
    SELECT group_id, count(DISTINCT repo_id) AS group_repos, count(DISTINCT repo_name) AS group_names
    FROM members JOIN names USING (repo_id)
    GROUP BY group_id
)
SELECT repo_id, group_id, group_repos, group_names FROM members JOIN sizes USING (group_id)
