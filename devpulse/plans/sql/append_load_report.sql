WITH packs AS (
    SELECT file_date, count(*) FILTER (reason IS NULL AND (j ->> '$.type') = 'CreateEvent') AS n
    FROM checked_lines
    GROUP BY ALL
),
loads AS (
    SELECT row_number() OVER (ORDER BY file_date)::INT AS load_no, *
    FROM (SELECT * FROM packs UNION ALL (SELECT * FROM packs ORDER BY file_date DESC LIMIT 1))
)
SELECT load_no, file_date, if(load_no = 1, 'create', 'append') AS load_mode, n AS rows_loaded,
    sum(n) OVER (ORDER BY load_no)::BIGINT AS table_rows
FROM loads
