"""Graph analyses of actors, repositories, repository names and forks."""
