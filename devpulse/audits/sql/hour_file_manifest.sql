WITH hours AS (
    SELECT
        range::DATE AS file_date,
        hour(range)::INT AS file_hour,
        strftime(range, '%Y-%m-%d-%-H.json.gz') AS source_name,
        strftime(range, 'CreateEvent_%Y%m%d%H.json') AS filtered_name,
        strftime(range, 'CreateEvent_%Y%m%d.json.gz') AS packed_name
    FROM range(TIMESTAMP '2019-01-01', TIMESTAMP '2020-06-14', INTERVAL 1 HOUR)
),
fetched AS (
    SELECT hours.*, count(DISTINCT fetched_at) AS n_fetches,
        first(size_bytes ORDER BY fetched_at DESC, size_bytes DESC) AS size_bytes
    FROM hours LEFT JOIN hour_files ON file_name = source_name
    GROUP BY ALL
)
SELECT *,
    CASE WHEN n_fetches = 0 THEN 'missing' WHEN size_bytes > 0 THEN 'present' ELSE 'empty' END AS state
FROM fetched
