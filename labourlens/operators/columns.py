"""Column handling: select, drop, rename, cast by prefix or type, fill,
sentinel codes and value-label metadata."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep columns in the given order; a repeated name is kept once."""
    seen: list[str] = []
    for n in names:
        if n not in seen:
            seen.append(n)
    return df.select(*seen)


def drop_columns(df: DataFrame, names: Iterable[str] = (), positions: Iterable[int] = ()) -> DataFrame:
    """Drop by name and by 0-based position."""
    cols = list(df.columns)
    drop = set(names) | {cols[i] for i in positions}
    return df.select(*[c for c in cols if c not in drop])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by name (``{old: new}``)."""
    return df.withColumnsRenamed(mapping)


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Give every column a new name by position.

    Rejects a list of the wrong length or with repeated names, which would
    otherwise silently misalign or shadow columns.
    """
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    if len(set(names)) != len(names):
        raise ValueError("repeated column names")
    return df.toDF(*names)


def cast_by_prefix(df: DataFrame, prefixes: Sequence[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Apply ``fn`` to every column whose name starts with one of
    ``prefixes``, ignoring case."""
    low = [p.lower() for p in prefixes]
    picked = [c for c in df.columns if any(c.lower().startswith(p) for p in low)]
    return df.withColumns({c: fn(F.col(c)) for c in picked}) if picked else df


def map_by_type(df: DataFrame, dtype: type[DataType], fn: Callable[[Column], Column]) -> DataFrame:
    """Apply ``fn`` to every column of one Spark type."""
    picked = [f.name for f in df.schema.fields if isinstance(f.dataType, dtype)]
    return df.withColumns({c: fn(F.col(c)) for c in picked}) if picked else df


def fill_nulls(df: DataFrame, value: Any, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with ``value`` in named columns, keeping their types."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value).cast(types[c])) for c in columns})


def sentinel_to_null(df: DataFrame, sentinels: dict[str, Iterable[Any]]) -> DataFrame:
    """Turn sentinel codes into nulls in named columns; other values,
    existing nulls and column types are left alone.

    ``sentinels`` maps a column to its codes; a ``range(lo, hi + 1)`` is
    written as a range test rather than expanded.
    """
    out = {}
    for c, codes in sentinels.items():
        if isinstance(codes, range) and codes.step == 1:
            hit = F.col(c).between(codes.start, codes.stop - 1)
        else:
            hit = F.col(c).isin(list(codes))
        out[c] = F.when(F.coalesce(hit, F.lit(False)), F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c))
    return df.withColumns(out)


def with_labels(df: DataFrame, column: str, labels: dict[int, str]) -> DataFrame:
    """Attach value labels to a column's metadata (codes stay as they are)."""
    meta = dict(df.schema[column].metadata)
    meta["value_labels"] = {str(k): v for k, v in labels.items()}
    return df.withMetadata(column, meta)


def strip_labels(df: DataFrame) -> DataFrame:
    """Remove value-label metadata from every column, keeping the codes."""
    out = df
    for f in df.schema.fields:
        if "value_labels" in f.metadata:
            meta = {k: v for k, v in f.metadata.items() if k != "value_labels"}
            out = out.withMetadata(f.name, meta)
    return out


def complete_cases(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows missing any (or any named) column."""
    return df.dropna(how="any", subset=list(columns) if columns else None)
