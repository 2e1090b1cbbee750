SELECT repo_name, entry.name AS language_name, entry.bytes AS bytes
FROM (SELECT repo_name, unnest("language") AS entry FROM repo_languages)
