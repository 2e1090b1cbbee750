WITH totals AS (
    SELECT
        language_name,
        sum(repos) FILTER (event_date < DATE '2020-03-11') AS repos_before,
        sum(repos) FILTER (event_date >= DATE '2020-03-11') AS repos_after,
        count(*) FILTER (event_date < DATE '2020-03-11') AS days_before,
        count(*) FILTER (event_date >= DATE '2020-03-11') AS days_after
    FROM daily_language_series
    GROUP BY ALL
)
SELECT
    language_name,
    repos_before / days_before AS mean_before,
    repos_after / days_after AS mean_after,
    mean_after - mean_before AS difference,
    mean_after / nullif(mean_before, 0) AS ratio,
    row_number() OVER (
        ORDER BY repos_after * days_before - repos_before * days_after DESC, language_name
    )::INT AS change_rank
FROM totals
WHERE days_before > 0 AND days_after > 0
