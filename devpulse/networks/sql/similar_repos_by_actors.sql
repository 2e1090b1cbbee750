WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY repo_id) AS size
    FROM (
        SELECT DISTINCT repo_id, actor_id
        FROM flat_events ANTI JOIN bots USING (actor_id)
        WHERE type IN ('CreateEvent', 'PushEvent') AND actor_id IS NOT NULL AND repo_id IS NOT NULL
    )
    QUALIFY size >= 3
)
SELECT a.repo_id AS repo_a, b.repo_id AS repo_b, count(*) AS shared_actors,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b USING (actor_id)
WHERE a.repo_id < b.repo_id
GROUP BY a.repo_id, b.repo_id, a.size, b.size
HAVING jaccard >= 0.5
