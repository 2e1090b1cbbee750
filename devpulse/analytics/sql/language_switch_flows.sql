WITH mains AS (
    SELECT actor_id, event_date >= DATE '2020-03-11' AS is_after, language_name
    FROM language_events
    WHERE type IN ('CreateEvent', 'PushEvent') AND id IS NOT NULL
    GROUP BY actor_id, is_after, language_name
    QUALIFY row_number() OVER (
        PARTITION BY actor_id, is_after ORDER BY count(DISTINCT id) DESC, language_name
    ) = 1
),
flows AS (
    SELECT b.language_name AS language_before, a.language_name AS language_after, count(*) AS n_actors
    FROM mains b JOIN mains a USING (actor_id)
    WHERE NOT b.is_after AND a.is_after
    GROUP BY ALL
)
SELECT *, n_actors / sum(n_actors) OVER (PARTITION BY language_before) AS share FROM flows
