WITH RECURSIVE ties AS (
    SELECT DISTINCT if(event_date < DATE '2020-03-11', 'before', 'after') AS period, actor_id, repo_id
    FROM flat_events ANTI JOIN bots USING (actor_id)
    WHERE type IN ('CreateEvent', 'PushEvent')
        AND created_at IS NOT NULL AND actor_id IS NOT NULL AND repo_id IS NOT NULL
),
links AS (
    SELECT DISTINCT period, a.actor_id, b.actor_id AS other_id
    FROM ties a JOIN ties b USING (period, repo_id)
),
-- Only an actor below all its neighbours can be the least of its group.
reach(period, actor_id, least_id) AS (
    SELECT period, actor_id, actor_id FROM links GROUP BY period, actor_id HAVING actor_id = min(other_id)
    UNION
    SELECT period, other_id, least_id
    FROM reach JOIN links USING (period, actor_id)
    WHERE least_id < other_id
),
members AS (SELECT period, actor_id, min(least_id) AS group_id FROM reach GROUP BY ALL),
sizes AS (
    SELECT period, group_id, count(DISTINCT actor_id) AS group_actors,
        count(DISTINCT repo_id) AS group_repos
    FROM members JOIN ties USING (period, actor_id)
    GROUP BY ALL
)
SELECT period, actor_id, group_id, group_actors, group_repos
FROM members JOIN sizes USING (period, group_id)
