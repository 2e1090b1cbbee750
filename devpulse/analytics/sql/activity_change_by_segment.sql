WITH near AS (
    SELECT
        *,
        CASE
            WHEN actor_id IS NULL THEN 'unknown'
            WHEN actor_id IN (SELECT actor_id FROM bots) THEN 'bot'
            ELSE 'person'
        END AS actor_kind,
        if(org_id IS NULL, 'personal', 'org') AS ownership,
        event_date >= DATE '2020-03-11' AS is_after
    FROM flat_events
    WHERE id IS NOT NULL AND type IS NOT NULL AND event_date - DATE '2020-03-11' BETWEEN -84 AND 83
)
SELECT
    actor_kind,
    ownership,
    type,
    count(DISTINCT id) FILTER (NOT is_after) AS events_before,
    count(DISTINCT id) FILTER (is_after) AS events_after,
    count(DISTINCT repo_id) FILTER (NOT is_after) AS repos_before,
    count(DISTINCT repo_id) FILTER (is_after) AS repos_after,
    events_after / nullif(events_before, 0) AS ratio
FROM near
GROUP BY actor_kind, ownership, type
