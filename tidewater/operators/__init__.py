"""DataFrame operators: windows, ordering, watermarks, panes, joins, merges, evictors."""
