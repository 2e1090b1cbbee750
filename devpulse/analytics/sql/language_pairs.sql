WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY language_name) AS repos
    FROM (SELECT DISTINCT repo_name, language_name FROM language_events)
),
pairs AS (
    SELECT a.language_name AS language_a, b.language_name AS language_b, count(*) AS repos_both,
        a.repos AS repos_a, b.repos AS repos_b
    FROM members a JOIN members b USING (repo_name)
    WHERE a.language_name < b.language_name
    GROUP BY ALL
)
SELECT *, repos_both * (SELECT count(DISTINCT repo_name) FROM members) / (repos_a * repos_b) AS lift
FROM pairs
