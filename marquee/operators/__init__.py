"""Lazy DataFrame operators: cleaning, profiling, joins, per-movie and per-genre analytics."""
