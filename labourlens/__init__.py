"""labourlens: labour-force survey analytics on Spark DataFrames.

The library ingests coded survey extracts (Parquet tables, fixed-width
lines described by a codebook, CSV lookups), keeps the current version of
every person-month, recodes codes into categories, joins lookups, computes
survey-weighted rates, monthly panels, growth series and profiles, and fits
linear models with categorical terms, interactions, absorbed fixed effects
and robust or clustered errors.  Every operator returns a DataFrame and
does its work over the rows in Spark; only k-by-k model matrices and small
level lists ever reach the Spark driver.
"""

__version__ = "0.1.0"
