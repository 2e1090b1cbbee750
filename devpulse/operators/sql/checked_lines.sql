-- Each archive line with its JSON object, if it is one, and the reason why it is invalid, if it is.
WITH objects AS (
    SELECT
        *,
        file_name[:10]::DATE AS file_date,
        regexp_extract(file_name, '-(\d+)\.json', 1)::INT AS file_hour,
        CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{') THEN raw_line END AS j
    FROM archive_lines
),
timed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(
            j ->> '$.created_at',
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'
        ) THEN make_timestamp(epoch_us(try_cast(j ->> '$.created_at' AS TIMESTAMPTZ)))
        END AS created_at
    FROM objects
)
SELECT
    *,
    CASE
        WHEN regexp_full_match(raw_line, '[ \t]*') THEN 'blank'
        WHEN j IS NULL THEN 'not_object'
        WHEN json_type(j, '$.id') NOT IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT')
            OR ((j ->> '$.created_at') IS NOT NULL AND created_at IS NULL)
            OR NOT list_has_all(['NULL', 'OBJECT'], json_type(j, ['$.repo', '$.org', '$.actor']))
            OR NOT list_has_all(
                ['NULL', 'VARCHAR'],
                json_type(j, ['$.type', '$.repo.name', '$.org.login', '$.actor.login'])
            )
            OR NOT list_has_all(
                ['NULL', 'BIGINT', 'UBIGINT'], json_type(j, ['$.repo.id', '$.org.id', '$.actor.id'])
            )
            OR list_max(try_cast(j ->> ['$.repo.id', '$.org.id', '$.actor.id'] AS HUGEINT[]))
                > 9223372036854775807
            THEN 'bad_field'
        WHEN (j ->> '$.type') IS NULL THEN 'no_type'
        WHEN (j ->> '$.id') IS NULL THEN 'no_id'
        WHEN created_at IS NULL THEN 'no_created_at'
    END AS reason
FROM timed
