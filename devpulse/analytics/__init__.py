"""Activity reports by period, actor, language and repository."""
