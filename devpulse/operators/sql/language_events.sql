-- Each source row once for each language of its repository name.
SELECT *
FROM flat_events
JOIN (
    SELECT DISTINCT repo_name, language_name FROM language_entries WHERE language_name IS NOT NULL
) USING (repo_name)
