"""DataFrame operators: column handling, dedup, joins, aggregates, windows,
quantiles, profiles and regression.  Operators take column names as
arguments; knowledge of survey codes lives in ``labourlens.functions``."""
