WITH missing AS (
    SELECT type, range AS hour_start
    FROM range(TIMESTAMP '2019-01-01', TIMESTAMP '2020-06-14', INTERVAL 1 HOUR),
        (VALUES ('CreateEvent'), ('PushEvent')) t(type)
    EXCEPT
    SELECT type, date_trunc('hour', created_at) FROM flat_events
),
runs AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY type ORDER BY hour_start)) AS run
    FROM missing
)
SELECT type, min(hour_start) AS gap_start, max(hour_start) + INTERVAL 1 HOUR AS gap_end,
    count(*) AS n_hours
FROM runs
GROUP BY type, run
