WITH classes AS (
    SELECT line_id,
        CASE
            WHEN type <> 'CreateEvent' THEN 'other_type'
            WHEN id IN (SELECT id FROM repo_events WHERE id IS NOT NULL) THEN 'loaded'
            WHEN row_number() OVER (PARTITION BY type, id ORDER BY file_date, file_hour, line_id) > 1
                THEN 'repeated'
            ELSE 'new'
        END AS class
    FROM valid_lines
)
SELECT
    file_name,
    count(*) AS n_lines,
    count(*) FILTER (class IS NULL) AS n_invalid,
    count(*) FILTER (class = 'other_type') AS n_other_type,
    count(*) FILTER (class = 'loaded') AS n_loaded,
    count(*) FILTER (class = 'repeated') AS n_repeated,
    count(*) FILTER (class = 'new') AS n_new
FROM archive_lines LEFT JOIN classes USING (line_id)
GROUP BY ALL
