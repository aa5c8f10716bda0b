"""Column-level functions: scalar helpers, predicates and survey recodes.

Everything here returns a ``pyspark.sql.Column`` built from built-in
expressions, so it stays inside whole-stage code generation.
"""
