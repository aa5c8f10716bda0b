"""Readers for the survey's inputs: Parquet tables, CSV lookups,
codebook-described fixed-width extracts and labelled Stata files."""
