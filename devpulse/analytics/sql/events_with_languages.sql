SELECT id, created_at, repo_name, repo_id, language_name
FROM flat_events LEFT JOIN language_entries USING (repo_name)
