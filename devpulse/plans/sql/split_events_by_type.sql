SELECT
    file_name,
    type,
    printf('%s_%s%02d.json', type, strftime(f.file_date, '%Y%m%d'), f.file_hour) AS output_name,
    count(id) AS n_events,
    count(DISTINCT id) AS n_ids
FROM (SELECT DISTINCT file_name, file_date, file_hour FROM checked_lines) f
CROSS JOIN (VALUES ('CreateEvent'), ('PushEvent')) t(type)
LEFT JOIN valid_lines USING (file_name, type)
GROUP BY ALL
