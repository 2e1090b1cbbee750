WITH RECURSIVE forks AS (
    SELECT try_cast(document ->> '$.forkee.id' AS BIGINT) AS child_id, repo_id AS parent_id, created_at
    FROM flat_events
    WHERE type = 'ForkEvent' AND json_type(document, '$.forkee.id') IN ('BIGINT', 'UBIGINT')
),
parents AS (
    SELECT child_id, parent_id
    FROM forks
    WHERE child_id <> parent_id
    QUALIFY row_number() OVER (PARTITION BY child_id ORDER BY created_at, parent_id) = 1
),
descent(child_id, root_id, depth) AS (
    SELECT child_id, parent_id, 1 FROM parents WHERE parent_id NOT IN (SELECT child_id FROM parents)
    UNION ALL
    SELECT p.child_id, root_id, depth + 1 FROM descent d JOIN parents p ON p.parent_id = d.child_id
)
SELECT child_id AS repo_id, parent_id, root_id, depth FROM parents LEFT JOIN descent USING (child_id)
