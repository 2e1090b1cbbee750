WITH RECURSIVE ties AS (
    SELECT DISTINCT actor_id, repo_id
    FROM flat_events ANTI JOIN bots USING (actor_id)
    WHERE actor_id IS NOT NULL AND repo_id IS NOT NULL
),
arcs AS (
    SELECT false AS is_repo, actor_id AS node, repo_id AS neighbour FROM ties
    UNION ALL
    SELECT true, repo_id, actor_id FROM ties
),
nodes AS (SELECT is_repo, node, count(*) AS degree, count(*) OVER () AS n FROM arcs GROUP BY 1, 2),
scores(step, is_repo, node, degree, n, score) AS (
    SELECT 0, is_repo, node, degree, n, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, NOT is_repo, neighbour, count(*), n, 0.15 / n + 0.85 * sum(score / degree)
    FROM scores JOIN arcs USING (is_repo, node)
    WHERE step < 20
    GROUP BY step, is_repo, neighbour, n
)
SELECT node AS repo_id, degree AS n_actors, score FROM scores WHERE step = 20 AND is_repo
