WITH sides AS (
    SELECT id, in_batch,
        struct_pack(
            created_at, type, repo_name, repo_id, org_login, org_id, actor_login, actor_id
        ) AS version
    FROM (
        SELECT *, false AS in_batch FROM flat_events
        UNION ALL BY NAME
        SELECT *, true AS in_batch FROM valid_lines
    )
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, in_batch
        ORDER BY created_at, type, repo_name, repo_id, org_login, org_id, actor_login, actor_id
    ) = 1
)
SELECT
    id,
    unnest(coalesce(batch.version, stored.version)),
    CASE
        WHEN stored.in_batch IS NULL THEN 'inserted'
        WHEN batch.in_batch AND batch.version IS DISTINCT FROM stored.version THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM (SELECT * FROM sides WHERE NOT in_batch) AS stored
FULL JOIN (SELECT * FROM sides WHERE in_batch) AS batch USING (id)
