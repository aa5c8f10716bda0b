"""Least squares over DataFrames, with robust, leverage-corrected and
clustered errors, categorical terms, interactions and absorbed effects.

Every pass over the data is a distributed aggregation:

1. rows missing a model column are dropped and the rows are collapsed to
   cells, one per distinct combination of the regressor, absorbed-effect
   and cluster columns, holding the count, the (weighted) mean outcome and
   the within-cell sum of squares;
2. levels of categorical terms are read from the cells (bounded by a cap);
3. XᵀWX and XᵀWy are summed over the cells, in a second pass around the
   column means if a model has numeric terms and an intercept, so that a
   date in days is told apart from a constant: the design row of a cell is
   one array column built from built-in expressions, and each partition
   adds its cells' outer products with NumPy (Arrow batches), so only one
   k-by-k partial per partition is shuffled and summed;
4. the driver solves the k-by-k system, dropping a term that is a linear
   combination of earlier kept terms;
5. a second aggregation sums residual terms for the error covariance, and
   clustered errors sum the per-cluster scores with one more grouping.

Within a cell every regressor is constant, so the residual sum of squares
of the cell is its within-cell sum of squares plus its size times the
squared gap between the cell mean and the fitted value: cell and row-level
fits agree exactly.  Cells stay distributed, so continuous regressors that
do not collapse still work; only k-by-k sums and level lists reach the
Spark driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import Any

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from .tdist import t_two_sided_p

COEF_SCHEMA = StructType([
    StructField("model", StringType()), StructField("term", StringType()),
    StructField("estimate", DoubleType()), StructField("std_error", DoubleType()),
    StructField("t_value", DoubleType()), StructField("p_value", DoubleType()),
    StructField("n", LongType()),
])


# ------------------------------------------------------------------ terms

@dataclass(frozen=True)
class Numeric:
    column: str
    name: str | None = None


@dataclass(frozen=True)
class Categorical:
    column: str
    base: Any = None
    levels: tuple | None = None


@dataclass(frozen=True)
class Interaction:
    left: Any
    right: Any


def numeric(column: str, name: str | None = None) -> Numeric:
    return Numeric(column, name)


def categorical(column: str, base: Any = None, levels: tuple | None = None) -> Categorical:
    return Categorical(column, base, levels)


def interact(left, right) -> Interaction:
    return Interaction(left, right)


def _columns_of(term) -> list[str]:
    if isinstance(term, Interaction):
        return _columns_of(term.left) + _columns_of(term.right)
    return [term.column]


def _categoricals(term) -> list[str]:
    if isinstance(term, Interaction):
        return _categoricals(term.left) + _categoricals(term.right)
    return [term.column] if isinstance(term, Categorical) else []


@dataclass
class DesignColumn:
    name: str
    expr: Column
    factors: dict = field(default_factory=dict)


def _expand(term, levels: dict[str, list]) -> list[DesignColumn]:
    if isinstance(term, Numeric):
        return [DesignColumn(term.name or term.column, F.col(term.column).cast("double"))]
    if isinstance(term, Categorical):
        lv = levels[term.column]
        base = term.base if term.base is not None else (lv[0] if lv else None)
        return [DesignColumn(f"{term.column}={v}", (F.col(term.column) == F.lit(v)).cast("double"), {term.column: v})
                for v in lv if v != base]
    out = []
    for a in _expand(term.left, levels):
        for b in _expand(term.right, levels):
            clash = any(k in b.factors and b.factors[k] != v for k, v in a.factors.items())
            if not clash:
                out.append(DesignColumn(f"{a.name}:{b.name}", a.expr * b.expr, {**a.factors, **b.factors}))
    return out


# ------------------------------------------------------------------ models

@dataclass
class Model:
    """One model: its terms, intercept, absorbed effects and error type.

    ``absorb`` names a column, or two whose effects are absorbed together, the
    one with fewer levels last.  ``vcov`` is ``classical``, ``HC1``, ``HC2`` or ``cluster`` (with
    ``cluster`` naming the column).  ``report`` limits the returned terms.
    ``extra_k`` adds to the number of estimated parameters used in degrees
    of freedom, e.g. 1 for an absorbed effect nested in the clusters.
    """
    name: str
    terms: list
    intercept: bool = True
    absorb: str | tuple[str, str] | None = None
    vcov: str = "HC1"
    cluster: str | None = None
    report: list[str] | None = None
    extra_k: int = 0

    def columns(self) -> list[str]:
        cols = [c for t in self.terms for c in _columns_of(t)]
        cols += [*self.effects(), *([self.cluster] if self.cluster else [])]
        return list(dict.fromkeys(cols))

    def effects(self) -> list[str]:
        return [self.absorb] if isinstance(self.absorb, str) else list(self.absorb or [])


@dataclass
class Fit:
    model: str
    terms: list[str]
    estimate: list
    std_error: list
    n: int
    k: int
    df: float
    r2: float | None
    rss: float
    within_r2: float | None = None  # against the means of the absorbed effects

    def rows(self, report: list[str] | None = None) -> list[tuple]:
        out = []
        for name, b, se in zip(self.terms, self.estimate, self.std_error):
            if report is not None and name not in report:
                continue
            if b is None or se is None or not math.isfinite(se):
                out.append((self.model, name, b, None, None, None, self.n))
                continue
            t = b / se if se > 0 else None
            p = t_two_sided_p(t, self.df) if t is not None else None
            out.append((self.model, name, float(b), float(se), t, p, self.n))
        return out


def build_cells(df: DataFrame, y: str | Column, keys: list[str], weight: str | None = None) -> DataFrame:
    """Collapse rows to cells of equal key values (nulls kept as groups).

    Unweighted cells hold the stable mean and variance; weighted cells
    hold the raw weighted moments needed by the sandwich.
    """
    ycol = F.col(y) if isinstance(y, str) else y
    base = df.select(*keys, ycol.cast("double").alias("_y"),
                     *( [F.col(weight).cast("double").alias("_w")] if weight else []))
    base = base.where(F.col("_y").isNotNull() & ~F.isnan("_y"))
    if weight:
        base = base.where(F.col("_w").isNotNull())
        return base.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_m"), F.sum("_w").alias("_sw"),
            F.sum(F.col("_w") * F.col("_y")).alias("_swy"),
            F.sum(F.col("_w") * F.col("_y") * F.col("_y")).alias("_swyy"),
            F.sum(F.col("_w") * F.col("_w")).alias("_sww"),
            F.sum(F.col("_w") * F.col("_w") * F.col("_y")).alias("_swwy"),
            F.sum(F.col("_w") * F.col("_w") * F.col("_y") * F.col("_y")).alias("_swwyy"),
        ).withColumn("_ybar", F.col("_swy") / F.col("_sw")) \
         .withColumn("_S", F.greatest(F.col("_swyy") - F.col("_swy") * F.col("_ybar"), F.lit(0.0)))
    return base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_m"), F.avg("_y").alias("_ybar"),
        (F.var_pop("_y") * F.count(F.lit(1))).alias("_S"),
    ).withColumn("_sw", F.col("_m").cast("double"))


def sized_cells(df: DataFrame, y: str | Column, keys: list[str], size: str) -> DataFrame:
    """Cells from rows that each stand for ``size`` equal ones."""
    ycol = F.col(y) if isinstance(y, str) else y
    rows = df.select(*keys, F.col(size).cast("long").alias("_m"), ycol.cast("double").alias("_ybar"))
    return rows.where(F.col("_ybar").isNotNull() & ~F.isnan("_ybar") & (F.col("_m") > 0)) \
        .withColumns({"_S": F.lit(0.0), "_sw": F.col("_m").cast("double")})


def _levels(cells: DataFrame, column: str, given, max_levels: int) -> list:
    if given is not None:
        return list(given)
    rows = cells.select(column).distinct().limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        raise ValueError(f"{column} has more than {max_levels} levels; absorb it instead")
    return sorted(r[0] for r in rows)


def _inverse(A: np.ndarray) -> np.ndarray:
    """Inverse of a symmetric positive definite matrix, computed on its
    equilibrated form (unit diagonal) so that a large-valued term such as a
    date in days does not swamp the small ones."""
    d = np.sqrt(np.diag(A))
    return np.linalg.inv(A / np.outer(d, d)) / np.outer(d, d)


def _keep_independent(A: np.ndarray, tol: float = 1e-9, raw: np.ndarray | None = None) -> list[int]:
    """Indices of columns kept in order; a column that is (numerically) a
    linear combination of earlier kept columns is dropped.  ``raw`` holds the
    squares of the columns before they were centred: what is left of a
    constant then is rounding."""
    diag = np.diag(A).copy()
    if raw is not None:
        diag[diag <= 1e-20 * raw] = 0.0
    scale = np.sqrt(np.where(diag > 0, diag, 1.0))
    As = A / np.outer(scale, scale)
    keep: list[int] = []
    for j in range(A.shape[0]):
        if diag[j] <= 0:
            continue
        if keep:
            sub = As[np.ix_(keep, keep)]
            r = As[j, j] - As[j, keep] @ np.linalg.solve(sub, As[keep, j])
        else:
            r = As[j, j]
        if r > tol:
            keep.append(j)
    return keep


GRAM_SCHEMA = "kind int, i int, j int, v double"


def _gram_partials(k: int):
    """Per-partition sums of the normal equations, as (kind, i, j, value) rows."""
    def run(batches):
        import numpy as np
        import pandas as pd
        A = np.zeros((k, k))
        b = np.zeros(k)
        tot = np.zeros(3)
        raw = np.zeros(k)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            X = np.stack(pdf["_x"].to_numpy()) if k else np.zeros((len(pdf), 0))
            sw = pdf["_sw"].to_numpy(dtype=float)
            if k and "_raw" in pdf:
                raw += sw @ np.stack(pdf["_raw"].to_numpy()) ** 2
            yc = pdf["_ybar"].to_numpy(dtype=float) - pdf["_shift"].to_numpy(dtype=float)
            A += (X * sw[:, None]).T @ X
            b += X.T @ (sw * yc)
            tot += [pdf["_m"].sum(), sw.sum(), (sw * pdf["_ybar"].to_numpy(dtype=float)).sum()]
        iu = np.triu_indices(k)
        rows = [pd.DataFrame({"kind": 0, "i": iu[0], "j": iu[1], "v": A[iu]}),
                pd.DataFrame({"kind": 1, "i": np.arange(k), "j": 0, "v": b}),
                pd.DataFrame({"kind": 2, "i": np.arange(3), "j": 0, "v": tot}),
                pd.DataFrame({"kind": 3, "i": np.arange(k), "j": 0, "v": raw})]
        yield pd.concat(rows).astype({"kind": "int32", "i": "int32", "j": "int32", "v": "float64"})
    return run


def _meat_partials(keep: list[int], beta: "np.ndarray", B: "np.ndarray", vcov: str, weighted: bool,
                   ybar_all: float):
    """Per-partition residual sums: RSS, TSS around the mean and around the
    absorbed effects, and the sandwich meat."""
    def run(batches):
        import numpy as np
        import pandas as pd
        kk = len(keep)
        meat = np.zeros((kk, kk))
        tot = np.zeros(3)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            X = np.stack(pdf["_x"].to_numpy())[:, keep] if kk else np.zeros((len(pdf), 0))
            sw = pdf["_sw"].to_numpy(dtype=float)
            ybar = pdf["_ybar"].to_numpy(dtype=float)
            S = pdf["_S"].to_numpy(dtype=float)
            shift = pdf["_shift"].to_numpy(dtype=float)
            t = shift + X @ beta
            e2 = S + sw * (ybar - t) ** 2
            tot += [e2.sum(), (S + sw * (ybar - ybar_all) ** 2).sum(), (S + sw * (ybar - shift) ** 2).sum()]
            if vcov == "HC1":
                if weighted:
                    q = (pdf["_swwyy"].to_numpy(dtype=float) - 2 * t * pdf["_swwy"].to_numpy(dtype=float)
                         + t * t * pdf["_sww"].to_numpy(dtype=float))
                else:
                    q = e2
            elif vcov == "HC2":
                h = np.einsum("ij,jk,ik->i", X, B, X)
                with np.errstate(divide="ignore", invalid="ignore"):
                    q = np.where(np.abs(1.0 - h) > 1e-12, e2 / (1.0 - h), 0.0)
            else:
                continue
            meat += (X * q[:, None]).T @ X
        iu = np.triu_indices(kk)
        rows = [pd.DataFrame({"kind": 0, "i": iu[0], "j": iu[1], "v": meat[iu]}),
                pd.DataFrame({"kind": 2, "i": np.arange(3), "j": 0, "v": tot})]
        yield pd.concat(rows).astype({"kind": "int32", "i": "int32", "j": "int32", "v": "float64"})
    return run


def _outer_partials(kk: int):
    """Per-partition Σ s sᵀ of cluster score vectors."""
    def run(batches):
        import numpy as np
        import pandas as pd
        M = np.zeros((kk, kk))
        g = 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            Sg = np.stack(pdf["_s"].to_numpy())
            M += Sg.T @ Sg
            g += len(pdf)
        iu = np.triu_indices(kk)
        rows = [pd.DataFrame({"kind": 0, "i": iu[0], "j": iu[1], "v": M[iu]}),
                pd.DataFrame({"kind": 2, "i": [0], "j": [0], "v": [float(g)]})]
        yield pd.concat(rows).astype({"kind": "int32", "i": "int32", "j": "int32", "v": "float64"})
    return run


def _reduce(parts: DataFrame, k: int) -> tuple[np.ndarray, dict]:
    """Sum partial rows across partitions (a small shuffle) and rebuild
    the symmetric matrix and the side totals on the driver."""
    rows = parts.groupBy("kind", "i", "j").agg(F.sum("v").alias("v")).collect()
    M = np.zeros((k, k))
    side: dict = {}
    for r in rows:
        if r.kind == 0:
            M[r.i, r.j] = M[r.j, r.i] = r.v
        else:
            side[(r.kind, r.i)] = r.v
    return M, side


def without_effect(df: DataFrame, columns: list[str], effect: str) -> DataFrame:
    """``df`` with the columns less their means, weighted by ``_sw``, within each level of ``effect``."""
    means = df.groupBy(F.col(effect).alias("_level")).agg(
        *[(F.sum(F.col("_sw") * F.col(c)) / F.sum("_sw")).alias(f"_mean{c}") for c in columns])
    return _less(df, columns, effect, means)


def _less(df: DataFrame, columns: list[str], effect: str, means: DataFrame) -> DataFrame:
    return df.join(means, df[effect] == means["_level"]).select(
        *[c for c in df.columns if c not in columns], *[(F.col(c) - F.col(f"_mean{c}")).alias(c) for c in columns])


def _demeaned_sums(b: "np.ndarray", columns: list[str]):
    """Per-partition sums by level of the second effect of what its values ``b`` and then the first effect leave."""
    def run(batches):
        import numpy as np
        import pyarrow as pa
        sums = np.zeros((b.shape[0], b.shape[1] + 1))
        for batch in batches:
            cells = batch.column("cells")
            starts = cells.offsets.to_numpy()[:-1] - cells.offsets[0].as_py()
            if not len(starts):
                continue
            flat = cells.flatten()
            level, w = flat.field("_code").to_numpy(), flat.field("_cw").to_numpy()
            x = np.stack([flat.field(c).to_numpy() for c in columns], 1)
            total = np.add.reduceat(w, starts)[:, None]
            means = np.add.reduceat(w[:, None] * (x - b[level]), starts) / total
            x = x - np.repeat(means, np.diff(np.append(starts, len(w))), axis=0)
            np.add.at(sums, level, np.column_stack([w[:, None] * x, w]))
        i, j = np.indices(sums.shape, np.int32).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(sums.ravel())], ["i", "j", "v"])
    return run


def _next_start(rounds: "list[tuple[np.ndarray, np.ndarray]]") -> "np.ndarray":
    """The mix of former rounds' results whose changes cancel best; rounds are
    linear, so this saves most of them."""
    now, change = rounds[-1]
    if len(rounds) == 1:
        return now
    mix = np.linalg.lstsq(np.stack([change - c for _, c in rounds[:-1]], 1), change, rcond=1e-10)[0]
    return now - np.stack([now - x for x, _ in rounds[:-1]], 1) @ mix


def without_two_effects(df: DataFrame, columns: list[str], first: str, second: str, max_levels: int = 5000,
                        tolerance: float = 1e-11, max_rounds: int = 1000) -> DataFrame:
    """``df`` with the columns cleared of two effects, as least squares on dummies for both would.

    The effects are fitted in turn, each to what the other leaves, until the
    second changes by no more than ``tolerance`` of a column's size.  Each
    round is one pass over a row per level of the first effect, which holds
    its weighted means for the levels of the second.  The second may have up
    to ``max_levels`` levels, whose values are all that reaches the Spark
    driver; the first has no bound.
    """
    spark = df.sparkSession
    levels = _levels(df.where(F.col(second).isNotNull()), second, None, max_levels)
    if not levels:
        return df
    codes = spark.createDataFrame([(v, i) for i, v in enumerate(levels)], T.StructType([df.schema[second], T.StructField("_code", T.IntegerType())]))
    pairs = df.groupBy(first, second).agg(F.sum("_sw").alias("_cw"), *[(F.sum(F.col("_sw") * F.col(c)) / F.sum("_sw")).alias(c) for c in columns])
    rows = pairs.join(F.broadcast(codes), second).groupBy(first).agg(F.collect_list(F.struct("_code", "_cw", *columns)).alias("cells")) \
        .select("cells").persist(StorageLevel.MEMORY_AND_DISK)
    b = np.zeros((len(levels), len(columns)))
    rounds: list[tuple[np.ndarray, np.ndarray]] = []
    try:
        for _ in range(max_rounds):
            sums = np.zeros((len(levels), len(columns) + 1))
            for r in rows.mapInArrow(_demeaned_sums(b, columns), "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect():
                sums[r.i, r.j] = r.v
            now = sums[:, :-1] / sums[:, -1:]
            rounds = [*rounds[-9:], (now, now - b)]
            if (np.abs(now - b).max(0) <= tolerance * np.abs(now).max(0)).all():
                b = now
                break
            b = np.stack([_next_start([(x[:, j], change[:, j]) for x, change in rounds]) for j in range(len(columns))], 1)
        else:
            raise ArithmeticError(f"the effects of {first} and {second} did not converge in {max_rounds} rounds")
    finally:
        rows.unpersist()
    means = spark.createDataFrame([(v, *map(float, x)) for v, x in zip(levels, b)],
                                  T.StructType([T.StructField("_level", df.schema[second].dataType), *[T.StructField(f"_mean{c}", DoubleType()) for c in columns]]))
    return without_effect(_less(df, columns, second, F.broadcast(means)), columns, first)


def fit_cells(cells: DataFrame, model: Model, weighted: bool, max_levels: int = 5000) -> Fit:
    """Fit one model on shared cells."""
    cols = model.columns()
    cm = cells.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols))) if cols else cells
    levels = {}
    for t in model.terms:
        for c in _categoricals(t):
            given = next((tt.levels for tt in _flat(model.terms) if isinstance(tt, Categorical) and tt.column == c), None)
            levels.setdefault(c, _levels(cm, c, given, max_levels))
    design: list[DesignColumn] = []
    if model.intercept and not model.absorb:
        design.append(DesignColumn("(Intercept)", F.lit(1.0)))
    for t in model.terms:
        design.extend(_expand(t, levels))
    k = len(design)
    names = [f"_x{i}" for i in range(k)]
    frame = cm.select("*", *[d.expr.alias(n) for d, n in zip(design, names)])
    shift, raw = F.lit(0.0), []
    if model.absorb:
        frame = frame.withColumns({f"_raw{n}": F.col(n) for n in names})
        frame, columns = frame.withColumn("_within", F.col("_ybar")), [*names, "_within"]
        frame = without_effect(frame, columns, *model.effects()) if len(model.effects()) == 1 else \
            without_two_effects(frame, columns, *model.effects(), max_levels)
        shift = F.col("_ybar") - F.col("_within")
        raw = [F.array(*[F.col(f"_raw{n}") for n in names]).alias("_raw")] if names else []
    extra = ["_swy", "_sww", "_swwy", "_swwyy"] if weighted else []
    keep_cols = [model.cluster] if model.cluster else []
    frame = frame.select(*keep_cols, "_m", "_sw", "_ybar", "_S", *extra, shift.alias("_shift"),
                         F.array(*[F.col(n) for n in names]).alias("_x") if k else
                         F.array().cast("array<double>").alias("_x"), *raw)
    frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        A, side = _reduce(frame.mapInPandas(_gram_partials(k), GRAM_SCHEMA), k)
        n = int(round(side.get((2, 0), 0.0)))
        if n == 0:
            return Fit(model.name, [d.name for d in design], [None] * k, [None] * k, 0, 0, 0, None, float("nan"))
        b = np.array([side.get((1, i), 0.0) for i in range(k)])
        keep = _keep_independent(A, raw=np.array([side.get((3, i), 0.0) for i in range(k)]) if raw else None) if k else []
        kk = len(keep)
        beta = np.full(k, np.nan)
        B = np.zeros((0, 0))
        if kk:
            B = _inverse(A[np.ix_(keep, keep)])
            beta[keep] = B @ b[keep]
        beta_k = beta[keep] if kk else np.zeros(0)
        ybar_all = side[(2, 2)] / side[(2, 1)]
        vc = model.vcov if model.vcov in ("HC1", "HC2") else "none"
        meat, side2 = _reduce(frame.mapInPandas(
            _meat_partials(keep, beta_k, B, vc, weighted, ybar_all), GRAM_SCHEMA), kk)
        rss, tss = side2.get((2, 0), 0.0), side2.get((2, 1), 0.0)
        k_df = kk + model.extra_k
        df_resid = n - k_df
        dfree = float(df_resid)
        V = None
        if kk:
            if model.vcov == "classical":
                V = B * (rss / df_resid) if df_resid > 0 else None
            elif model.vcov == "HC1":
                V = (B @ meat @ B) * (n / df_resid) if df_resid > 0 else None
            elif model.vcov == "HC2":
                V = B @ meat @ B
            elif model.vcov == "cluster":
                beta_full = [float(v) if not np.isnan(v) else 0.0 for v in beta]
                fitted = F.aggregate(F.zip_with("_x", F.lit(beta_full), lambda a, c: a * c), F.lit(0.0),
                                     lambda acc, v: acc + v)
                t_c = F.col("_shift") + fitted
                score = (F.col("_sw") * (F.col("_ybar") - t_c)) if not weighted else \
                    (F.col("_swy") - t_c * F.col("_sw"))
                s = frame.groupBy(model.cluster).agg(
                    F.array(*[F.sum(score * F.col("_x")[j]) for j in keep]).alias("_s"))
                M2, side3 = _reduce(s.mapInPandas(_outer_partials(kk), GRAM_SCHEMA), kk)
                G = int(round(side3.get((2, 0), 0.0)))
                if G > 1 and df_resid > 0:
                    V = (G / (G - 1)) * ((n - 1) / df_resid) * (B @ M2 @ B)
                dfree = float(G - 1)
            else:
                raise ValueError(f"unknown vcov {model.vcov!r}")
        se = [None] * k
        est = [None] * k
        for pos, j in enumerate(keep):
            est[j] = float(beta[j])
            if V is not None:
                v = V[pos, pos]
                se[j] = float(math.sqrt(v)) if v >= 0 else float("nan")
        within = side2.get((2, 2), 0.0)
        return Fit(model.name, [d.name for d in design], est, se, n, k_df, dfree, (1.0 - rss / tss) if tss > 0 else None, rss,
                   (1.0 - rss / within) if model.absorb and within > 0 else None)
    finally:
        frame.unpersist()


def _flat(terms):
    for t in terms:
        if isinstance(t, Interaction):
            yield from _flat([t.left, t.right])
        else:
            yield t


def _batch_gram(centres: list):
    """Normal-equation partials of several plain models in one pass, each
    design column less its entry in ``centres``."""
    ks = [len(c) for c in centres]

    def run(batches):
        import numpy as np
        import pandas as pd
        A = [np.zeros((k, k)) for k in ks]
        b = [np.zeros(k) for k in ks]
        tot = [np.zeros(3) for _ in ks]
        for pdf in batches:
            if len(pdf) == 0:
                continue
            sw_all = pdf["_sw"].to_numpy(dtype=float)
            y_all = pdf["_ybar"].to_numpy(dtype=float)
            m_all = pdf["_m"].to_numpy(dtype=float)
            for mi, k in enumerate(ks):
                col = pdf[f"_x{mi}"]
                ok = col.notna().to_numpy()
                if not ok.any():
                    continue
                X = np.stack(col[ok].to_numpy()) - centres[mi] if k else np.zeros((int(ok.sum()), 0))
                sw, yb = sw_all[ok], y_all[ok]
                A[mi] += (X * sw[:, None]).T @ X
                b[mi] += X.T @ (sw * yb)
                tot[mi] += [m_all[ok].sum(), sw.sum(), (sw * yb).sum()]
        frames = []
        for mi, k in enumerate(ks):
            iu = np.triu_indices(k)
            frames += [pd.DataFrame({"model": mi, "kind": 0, "i": iu[0], "j": iu[1], "v": A[mi][iu]}),
                       pd.DataFrame({"model": mi, "kind": 1, "i": np.arange(k), "j": 0, "v": b[mi]}),
                       pd.DataFrame({"model": mi, "kind": 2, "i": np.arange(3), "j": 0, "v": tot[mi]})]
        yield pd.concat(frames).astype({"model": "int32", "kind": "int32", "i": "int32", "j": "int32",
                                        "v": "float64"})
    return run


def _batch_meat(specs: list, weighted: bool):
    """Residual partials (RSS, TSS, sandwich meat) of several plain models
    in one pass; ``specs`` holds (keep, beta, B, vcov, ybar_all, centre) per model."""
    def run(batches):
        import numpy as np
        import pandas as pd
        meats = [np.zeros((len(sp[0]), len(sp[0]))) for sp in specs]
        tots = [np.zeros(2) for _ in specs]
        for pdf in batches:
            if len(pdf) == 0:
                continue
            for mi, (keep, beta, B, vcov, ybar_all, centre) in enumerate(specs):
                col = pdf[f"_x{mi}"]
                ok = col.notna().to_numpy()
                if not ok.any():
                    continue
                kk = len(keep)
                X = (np.stack(col[ok].to_numpy()) - centre)[:, keep] if kk else np.zeros((int(ok.sum()), 0))
                sw = pdf["_sw"].to_numpy(dtype=float)[ok]
                ybar = pdf["_ybar"].to_numpy(dtype=float)[ok]
                S = pdf["_S"].to_numpy(dtype=float)[ok]
                t = X @ beta
                e2 = S + sw * (ybar - t) ** 2
                tots[mi] += [e2.sum(), (S + sw * (ybar - ybar_all) ** 2).sum()]
                if vcov == "HC1":
                    q = e2
                    if weighted:
                        q = (pdf["_swwyy"].to_numpy(dtype=float)[ok] - 2 * t * pdf["_swwy"].to_numpy(dtype=float)[ok]
                             + t * t * pdf["_sww"].to_numpy(dtype=float)[ok])
                elif vcov == "HC2":
                    h = np.einsum("ij,jk,ik->i", X, B, X)
                    with np.errstate(divide="ignore", invalid="ignore"):
                        q = np.where(np.abs(1.0 - h) > 1e-12, e2 / (1.0 - h), 0.0)
                else:
                    continue
                meats[mi] += (X * q[:, None]).T @ X
        frames = []
        for mi, meat in enumerate(meats):
            iu = np.triu_indices(meat.shape[0])
            frames += [pd.DataFrame({"model": mi, "kind": 0, "i": iu[0], "j": iu[1], "v": meat[iu]}),
                       pd.DataFrame({"model": mi, "kind": 2, "i": np.arange(2), "j": 0, "v": tots[mi]})]
        yield pd.concat(frames).astype({"model": "int32", "kind": "int32", "i": "int32", "j": "int32",
                                        "v": "float64"})
    return run


BATCH_SCHEMA = "model int, kind int, i int, j int, v double"


def _reduce_batch(parts: DataFrame, ks: list[int]) -> list[tuple[np.ndarray, dict]]:
    rows = parts.groupBy("model", "kind", "i", "j").agg(F.sum("v").alias("v")).collect()
    out = [(np.zeros((k, k)), {}) for k in ks]
    for r in rows:
        M, side = out[r.model]
        if r.kind == 0:
            M[r.i, r.j] = M[r.j, r.i] = r.v
        else:
            side[(r.kind, r.i)] = r.v
    return out


def _complete(model: Model) -> Column:
    cols = model.columns()
    return F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)) if cols else F.lit(True)


def _from_text(value: str, dtype):
    from pyspark.sql import types as T
    import datetime as dt
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return int(value)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return float(value)
    if isinstance(dtype, T.DateType):
        return dt.date.fromisoformat(value)
    if isinstance(dtype, T.BooleanType):
        return value == "true"
    return value


def _all_levels(cells: DataFrame, models: list[Model], max_levels: int) -> list[dict]:
    """Sorted levels of every categorical term of every model, read from
    that model's complete cells, in one job.  Levels given on a term are
    used as they are."""
    wanted = []
    for mi, m in enumerate(models):
        for t in _flat(m.terms):
            if isinstance(t, Categorical) and t.levels is None and (mi, t.column) not in wanted:
                wanted.append((mi, t.column))
    found: dict = {key: set() for key in wanted}
    if wanted:
        items = [F.when(_complete(models[mi]) & F.col(c).isNotNull(),
                        F.struct(F.lit(i).alias("k"), F.col(c).cast("string").alias("v")))
                 for i, (mi, c) in enumerate(wanted)]
        pairs = cells.select(F.explode(F.array(*items)).alias("s")).where(F.col("s").isNotNull()) \
            .select("s.k", "s.v").distinct()
        cap = max_levels * len(wanted)
        rows = pairs.limit(cap + 1).collect()
        types = {f.name: f.dataType for f in cells.schema.fields}
        for r in rows:
            mi, c = wanted[r.k]
            found[(mi, c)].add(_from_text(r.v, types[c]))
        for (mi, c), vals in found.items():
            if len(vals) > max_levels:
                raise ValueError(f"{c} has more than {max_levels} levels; absorb it instead")
    out = []
    for mi, m in enumerate(models):
        lv = {}
        for t in _flat(m.terms):
            if isinstance(t, Categorical):
                lv[t.column] = list(t.levels) if t.levels is not None else sorted(found[(mi, t.column)])
        out.append(lv)
    return out


def _fit_plain_batch(cells: DataFrame, models: list[Model], weighted: bool, levels: list[dict]) -> list[Fit]:
    """Fit models without absorbed effects or clusters together: one pass
    for all normal equations and one for all residual sums."""
    designs = []
    for model, lv in zip(models, levels):
        design = [DesignColumn("(Intercept)", F.lit(1.0))] if model.intercept else []
        for t in model.terms:
            design.extend(_expand(t, lv))
        designs.append(design)
    xs = []
    for mi, (model, design) in enumerate(zip(models, designs)):
        arr = F.array(*[d.expr for d in design]) if design else F.array().cast("array<double>")
        xs.append(F.when(_complete(model), arr).alias(f"_x{mi}"))
    extra = ["_sww", "_swwy", "_swwyy"] if weighted else []
    frame = cells.select("_m", "_sw", "_ybar", "_S", *extra, *xs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ks = [len(d) for d in designs]
        centres = [np.zeros(k) for k in ks]
        grams = _reduce_batch(frame.mapInPandas(_batch_gram(centres), BATCH_SCHEMA), ks)
        raws = [np.diag(A) for A, _ in grams]
        numbers = [m.intercept and any(isinstance(t, Numeric) for t in _flat(m.terms)) for m in models]
        if any(numbers):
            # The intercept's row holds the column sums.
            centres = [np.append(0.0, A[0, 1:] / A[0, 0]) if has and A[0, 0] > 0 else c
                       for (A, _), has, c in zip(grams, numbers, centres)]
            grams = _reduce_batch(frame.mapInPandas(_batch_gram(centres), BATCH_SCHEMA), ks)
        specs, solved = [], []
        for (A, side), k, raw in zip(grams, ks, raws):
            n = int(round(side.get((2, 0), 0.0)))
            keep = _keep_independent(A, raw=raw) if (k and n) else []
            beta = np.full(k, np.nan)
            B = np.zeros((0, 0))
            if keep:
                b = np.array([side.get((1, i), 0.0) for i in range(k)])
                B = _inverse(A[np.ix_(keep, keep)])
                beta[keep] = B @ b[keep]
            ybar_all = side[(2, 2)] / side[(2, 1)] if side.get((2, 1)) else 0.0
            solved.append((n, keep, beta, B))
            specs.append((keep, beta[keep] if keep else np.zeros(0), B, "none", ybar_all))
        specs = [(kp, bt, B, m.vcov if m.vcov in ("HC1", "HC2") else "none", ya, centre)
                 for (kp, bt, B, _, ya), m, centre in zip(specs, models, centres)]
        meats = _reduce_batch(frame.mapInPandas(_batch_meat(specs, weighted), BATCH_SCHEMA),
                              [len(sp[0]) for sp in specs])
    finally:
        frame.unpersist()
    fits = []
    for model, design, (n, keep, beta, B), (meat, side2), centre in zip(models, designs, solved, meats, centres):
        k = len(design)
        kk = len(keep)
        rss, tss = side2.get((2, 0), 0.0), side2.get((2, 1), 0.0)
        df_resid = n - kk - model.extra_k
        V = None
        if kk and df_resid > 0:
            if model.vcov == "classical":
                V = B * (rss / df_resid)
            elif model.vcov == "HC1":
                V = (B @ meat @ B) * (n / df_resid)
            elif model.vcov == "HC2":
                V = B @ meat @ B
            else:
                raise ValueError(f"unknown vcov {model.vcov!r}")
        if keep and centre.any():
            # Back from centred columns: only the intercept changes.
            undo = np.eye(kk)
            undo[0] -= centre[keep]
            beta[keep] = undo @ beta[keep]
            V = None if V is None else undo @ V @ undo.T
        est, se = [None] * k, [None] * k
        for pos, j in enumerate(keep):
            est[j] = float(beta[j])
            if V is not None:
                v = V[pos, pos]
                se[j] = float(math.sqrt(v)) if v >= 0 else float("nan")
        r2 = (1.0 - rss / tss) if tss > 0 else None
        fits.append(Fit(model.name, [d.name for d in design], est, se, n, kk + model.extra_k, float(df_resid),
                        r2, rss))
    return fits


def fit_models(df: DataFrame, y: str | Column, models: list[Model], weight: str | None = None,
               size: str | None = None, max_levels: int = 5000) -> tuple[DataFrame, list[Fit]]:
    """Fit several models of one outcome from shared cells.

    ``size`` names a column with the number of equal rows that each row
    stands for.  A categorical term with more than ``max_levels`` levels is
    refused, since the driver solves a system with a row for each.

    Models without absorbed effects or clusters are fitted together (one
    pass for all normal equations, one for all residual sums); the others
    take their own passes.  Returns the coefficient table (model, term,
    estimate, std_error, t_value, p_value, n) and the fit summaries.
    """
    keys = list(dict.fromkeys(c for m in models for c in m.columns()))
    weighted = weight is not None
    if size and weighted:
        raise ValueError("rows with a size can't be weighted as well")
    cells = (sized_cells(df, y, keys, size) if size else build_cells(df, y, keys, weight)) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        plain = [m for m in models if not m.absorb and m.vcov != "cluster"]
        by_name = {}
        if plain:
            levels = _all_levels(cells, plain, max_levels)
            for m, f in zip(plain, _fit_plain_batch(cells, plain, weighted, levels)):
                by_name[id(m)] = f
        for m in models:
            if id(m) not in by_name:
                by_name[id(m)] = fit_cells(cells, m, weighted, max_levels)
        fits = [by_name[id(m)] for m in models]
    finally:
        cells.unpersist()
    rows = [r for m, f in zip(models, fits) for r in f.rows(m.report)]
    spark = df.sparkSession
    return spark.createDataFrame(rows, COEF_SCHEMA), fits
