SELECT
    landing_date,
    (DATE '2020-06-14' - landing_date)::INT AS age_days,
    age_days >= 30 AS expired,
    rows_before,
    if(expired, 0, rows_before) AS rows_after
FROM (SELECT loaded_at::DATE AS landing_date, count(*) AS rows_before FROM flat_events GROUP BY ALL)
