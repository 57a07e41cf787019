"""DataFrame operators of the deal search, ranking, search and history."""
