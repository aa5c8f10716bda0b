"""Analyses built from the operators, one function per output table.

Each module has DataFrame-level builders and, for every output, a job
function taking ``(spark, data_dir)`` that reads the tables it needs from
the data folder and returns the result DataFrame.
"""
