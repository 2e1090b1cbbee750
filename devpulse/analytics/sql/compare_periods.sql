WITH days AS (
    SELECT
        event_date >= DATE '2020-03-11' AS is_after,
        count(DISTINCT repo_id) AS repos,
        count(*) FILTER (type = 'CreateEvent') AS creates
    FROM flat_events
    GROUP BY event_date
),
metrics AS (
    SELECT metric, is_after, if(metric = 'active_repos_number', repos, creates) AS n
    FROM (VALUES ('active_repos_number'), ('create_events_number')) m(metric) LEFT JOIN days ON true
)
SELECT
    metric,
    count(*) FILTER (NOT is_after) AS days_before,
    count(*) FILTER (is_after) AS days_after,
    avg(n) FILTER (NOT is_after) AS mean_before,
    avg(n) FILTER (is_after) AS mean_after,
    mean_after - mean_before AS difference,
    mean_after / nullif(mean_before, 0) AS ratio,
    difference / nullif(sqrt(
        var_samp(n) FILTER (NOT is_after) / days_before + var_samp(n) FILTER (is_after) / days_after
    ), 0) AS t_value
FROM metrics
GROUP BY metric
