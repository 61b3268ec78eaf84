"""Generic DataFrame operators: projections, joins, picks, keys, checks."""
