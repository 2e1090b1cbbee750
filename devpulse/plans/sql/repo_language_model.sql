SELECT repo_name, language_name FROM language_entries
