WITH kept AS (
    SELECT *,
        CASE
            WHEN type IN ('CreateEvent', 'DeleteEvent', 'PushEvent') THEN document -> '$.ref'
            WHEN type = 'ReleaseEvent' THEN document -> '$.release.tag_name'
        END AS a_ref,
        CASE WHEN type IN ('CreateEvent', 'DeleteEvent') THEN document -> '$.ref_type' END AS a_kind,
        CASE WHEN type = 'PushEvent' THEN document -> '$.size' END AS a_size,
        CASE WHEN type = 'PushEvent' THEN document -> '$.commits' END AS a_list,
        CASE WHEN type IN ('PullRequestEvent', 'IssuesEvent', 'ReleaseEvent')
            THEN document -> '$.action' END AS an_action,
        CASE type
            WHEN 'PullRequestEvent' THEN document -> '$.number'
            WHEN 'IssuesEvent' THEN document -> '$.issue.number'
        END AS a_number,
        CASE WHEN type = 'PullRequestEvent' THEN document -> '$.pull_request.merged' END AS a_flag,
        CASE WHEN type = 'ForkEvent' THEN document -> '$.forkee.id' END AS a_fork
    FROM flat_events
    WHERE id IS NOT NULL AND created_at IS NOT NULL AND document IS NOT NULL AND type IN (
        'CreateEvent', 'DeleteEvent', 'PushEvent', 'PullRequestEvent', 'IssuesEvent', 'ForkEvent',
        'ReleaseEvent'
    )
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at, type, repo_id, payload) = 1
)
SELECT id, type, created_at, repo_id,
    CASE WHEN json_type(a_ref) = 'VARCHAR' THEN a_ref ->> '$' END AS ref,
    CASE WHEN json_type(a_kind) = 'VARCHAR' THEN a_kind ->> '$' END AS ref_type,
    CASE WHEN json_type(a_size) LIKE '%BIGINT' THEN try_cast(a_size AS BIGINT) END AS push_size,
    CASE WHEN json_type(a_list) = 'ARRAY' THEN json_array_length(a_list)::INT END AS n_commits,
    CASE WHEN json_type(an_action) = 'VARCHAR' THEN an_action ->> '$' END AS action,
    CASE WHEN json_type(a_number) LIKE '%BIGINT' THEN try_cast(a_number AS BIGINT) END AS number,
    CASE WHEN json_type(a_flag) = 'BOOLEAN' THEN try_cast(a_flag AS BOOLEAN) END AS merged,
    CASE WHEN json_type(a_fork) LIKE '%BIGINT' THEN try_cast(a_fork AS BIGINT) END AS forkee_id
FROM kept
