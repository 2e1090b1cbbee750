SELECT
    repo_name,
    language_name,
    CASE WHEN bool_and(is_next) THEN 'added' WHEN bool_or(is_next) THEN 'resized' ELSE 'removed' END
        AS change_kind,
    max(bytes) FILTER (NOT is_next) AS old_bytes,
    max(bytes) FILTER (is_next) AS new_bytes
FROM (
    SELECT *, false AS is_next FROM language_entries
    UNION ALL
    SELECT *, true FROM next_language_entries
)
WHERE repo_name IS NOT NULL AND language_name IS NOT NULL
GROUP BY repo_name, language_name
HAVING change_kind <> 'resized' OR old_bytes IS DISTINCT FROM new_bytes
