"""DataFrame operators: preparation, joins, tabulation, quality checks and merges."""
