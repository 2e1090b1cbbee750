WITH people AS (
    SELECT repo_id, actor_id, count(DISTINCT id) AS made
    FROM flat_events
    ANTI JOIN bots USING (actor_id)
    WHERE type IN ('CreateEvent', 'PushEvent')
        AND id IS NOT NULL AND repo_id IS NOT NULL AND actor_id IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        row_number() OVER busiest_first AS place,
        sum(made) OVER busiest_first AS so_far,
        sum(made) OVER (PARTITION BY repo_id) AS total
    FROM people
    WINDOW busiest_first AS (PARTITION BY repo_id ORDER BY made DESC, actor_id)
)
SELECT
    repo_id,
    count(*) AS n_contributors,
    sum(made)::BIGINT AS n_events,
    min(place) FILTER (2 * so_far > total) AS bus_factor,
    max(made) / sum(made) AS top_share
FROM ranked
GROUP BY ALL
