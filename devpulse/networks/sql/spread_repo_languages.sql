WITH RECURSIVE ties AS (
    SELECT DISTINCT actor_id, repo_id, repo_name
    FROM flat_events ANTI JOIN bots USING (actor_id)
    WHERE type IN ('CreateEvent', 'PushEvent') AND actor_id IS NOT NULL AND repo_id IS NOT NULL
),
reached(repo_id, language_name, hops) USING KEY (repo_id) AS (
    SELECT repo_id, first(language_name ORDER BY bytes DESC NULLS LAST, language_name), 0
    FROM ties JOIN language_entries USING (repo_name)
    WHERE language_name IS NOT NULL
    GROUP BY repo_id
    UNION ALL
    SELECT b.repo_id, min(language_name), min(hops) + 1
    FROM reached JOIN ties a USING (repo_id) JOIN ties b USING (actor_id)
    WHERE b.repo_id NOT IN (SELECT repo_id FROM recurring.reached)
    GROUP BY b.repo_id
)
SELECT DISTINCT repo_id, language_name, hops
FROM ties LEFT JOIN reached USING (repo_id)
WHERE hops IS DISTINCT FROM 0
