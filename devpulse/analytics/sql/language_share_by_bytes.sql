WITH weights AS (
    SELECT repo_name, language_name, max(bytes) / sum(max(bytes)) OVER (PARTITION BY repo_name) AS weight
    FROM language_entries
    WHERE language_name IS NOT NULL AND bytes > 0
    GROUP BY repo_name, language_name
),
months AS (
    SELECT month_start, language_name, count(*) AS n_repos, sum(weight) AS weighted_repos
    FROM (SELECT DISTINCT month_start, repo_name FROM flat_events WHERE created_at IS NOT NULL)
    JOIN weights USING (repo_name)
    GROUP BY ALL
)
SELECT *, weighted_repos / sum(weighted_repos) OVER (PARTITION BY month_start) AS share FROM months
