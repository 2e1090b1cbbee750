WITH in_range AS (
    SELECT type, event_date AS report_date, loaded_at
    FROM flat_events
    WHERE type IS NOT NULL AND event_date BETWEEN DATE '2019-01-01' AND DATE '2020-06-13'
),
days AS (
    SELECT type, report_date, count(loaded_at) AS n_rows
    FROM (SELECT DISTINCT type FROM in_range)
    CROSS JOIN (SELECT DATE '2019-01-01' + range::INT AS report_date FROM range(530))
    LEFT JOIN in_range USING (type, report_date)
    GROUP BY ALL
),
levels AS (
    SELECT d.type, d.report_date, d.n_rows, median(h.n_rows::DOUBLE) AS baseline,
        mad(h.n_rows::DOUBLE) AS spread
    FROM days d
    CROSS JOIN range(1, 9) weeks(back)
    JOIN days h ON h.type = d.type AND h.report_date = d.report_date - 7 * back::INT
    WHERE d.report_date >= DATE '2019-02-26'
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN n_rows - baseline > 5 * greatest(spread, 1) THEN 'high'
        WHEN baseline - n_rows > 5 * greatest(spread, 1) THEN 'low'
        ELSE 'normal'
    END AS verdict
FROM levels
