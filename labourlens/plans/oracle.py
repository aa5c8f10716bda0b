"""Shared fragments of the reference SQL (DuckDB dialect) that the tests
run over the same tables to check the Spark jobs."""

from __future__ import annotations

# Current survey records: the latest release of each person-month.
CURRENT_RECORDS_CTE = """
current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY year, month, serial, pernum
                                 ORDER BY release_ts DESC) AS _rn
    FROM survey_persons) WHERE _rn = 1
)"""

ID_VARS = ("SERIAL", "CPSID", "CPSIDP", "HRHHID", "HRHHID2")
# Fields that carry implied decimals in the extract layout.
DECIMAL_VARS = ("HWTFINL", "WTFINL", "EARNWT", "HOURWAGE", "EARNWEEK")


def _field(var: str) -> str:
    start = f"(SELECT start_pos FROM codebook_vars WHERE var_name = '{var}')"
    width = f"(SELECT width FROM codebook_vars WHERE var_name = '{var}')"
    dec = f"(SELECT implied_decimals FROM codebook_vars WHERE var_name = '{var}')"
    raw = f"NULLIF(trim(substr(line, {start}, {width})), '')"
    if var in DECIMAL_VARS:
        return f'TRY_CAST({raw} AS BIGINT) / power(10, {dec}) AS "{var.lower()}"'
    kind = "BIGINT" if var in ID_VARS else "INTEGER"
    return f'TRY_CAST({raw} AS {kind}) AS "{var.lower()}"'


def demographic_sql(variables: list[str]) -> str:
    """CTE ``demo``: distinct accepted extract lines cut into the named fields."""
    fields = ",\n    ".join(_field(v) for v in variables)
    return f"""
lines AS (SELECT DISTINCT regexp_replace(record, '\\r$', '') AS line FROM extract_records),
accepted AS (
  SELECT line FROM lines
  WHERE NOT starts_with(line, '#')
    AND length(line) >= (SELECT max(start_pos + width - 1) FROM codebook_vars)
),
demo AS (
  SELECT
    {fields}
  FROM accepted
)"""
