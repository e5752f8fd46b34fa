"""Model fitting: class weights, logistic regression, Platt scaling.

Fits are distributed Newton iterations. Each step is one grouped aggregate
that returns, per group (year, model, ...), the gradient and Hessian of the
objective; only those few numbers reach the Spark driver, which solves the
small linear systems and broadcasts the new coefficients for the next step.
All groups (every year at once) advance together, so a step is one job no
matter how many years there are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from loanlens import spec
from loanlens.functions.columns import clip_probability, logit, sigmoid


def class_weights(train: DataFrame, by: Sequence[str] = ("year",), label: str = spec.TARGET) -> DataFrame:
    """Balanced class weights ``n / (2 n_class)`` and the positive weight.

    Class counts are floored at 1; ``pos_weight = n_denied / max(n_approved, 1)``
    is repeated on both rows of a year.
    """
    by = list(by)
    counts = train.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col(label) == 1).alias("_n1"),
        F.count_if(F.col(label) == 0).alias("_n0"),
    )
    rows = counts.select(
        *by,
        "_n",
        "_n0",
        "_n1",
        F.explode(F.array(F.lit(0), F.lit(1))).alias(label),
    )
    n_class = F.greatest(F.when(F.col(label) == 1, F.col("_n1")).otherwise(F.col("_n0")), F.lit(1))
    return rows.select(
        *by,
        F.col(label).cast("int"),
        n_class.cast("bigint").alias("n_class"),
        (F.col("_n") / (F.lit(2.0) * n_class)).alias("weight"),
        (F.col("_n0") / F.greatest(F.col("_n1"), F.lit(1))).alias("pos_weight"),
    )


def _dot(x: str, beta: str, d: int) -> Column:
    z = F.lit(0.0)
    for j in range(d):
        z = z + F.col(x)[j] * F.col(beta)[j]
    return z


def newton_logistic(
    spark: SparkSession,
    rows: DataFrame,
    by: Sequence[str],
    d: int,
    x: str = "_x",
    label: str = "_y",
    weight: str | None = None,
    l2: float = 0.0,
    penalized: Sequence[bool] | None = None,
    init: Mapping[tuple, Sequence[float]] | None = None,
    tol: float = 1e-10,
    max_iter: int = 50,
) -> dict[tuple, np.ndarray]:
    """Minimize per group ``sum(w * logloss)/sum(w) + l2/2 * sum(beta_j^2)`` over penalized j.

    ``rows`` has the group columns, an array ``x`` of ``d`` doubles (include
    a constant 1 for an intercept), ``label`` in {0, 1} and an optional
    ``weight``. Returns ``{group tuple: beta}``. The caller persists ``rows``
    when it is expensive to recompute: each step scans it once.
    """
    by = list(by)
    pen = np.array(penalized if penalized is not None else [True] * d, dtype=float)
    groups = [tuple(r) for r in rows.select(*by).distinct().collect()]
    beta = {g: np.array(init[g] if init and g in init else np.zeros(d), dtype=float) for g in groups}
    w = F.col(weight) if weight else F.lit(1.0)
    pairs = [(j, k) for j in range(d) for k in range(j, d)]
    group_types = dict(rows.dtypes)
    beta_schema = T.StructType(
        [T.StructField(c, _spark_type(group_types[c])) for c in by] + [T.StructField("_beta", T.ArrayType(T.DoubleType()))]
    )
    active = set(groups)
    for _ in range(max_iter):
        if not active:
            break
        if d <= 4:
            stats = _sql_moments(spark, rows, by, d, x, label, w, beta, active, beta_schema, pairs)
        else:
            stats = moment_sums(rows, by, d, x, label, weight, beta, active)
        done = set()
        for g, (W, gsum, hsum) in stats.items():
            if W <= 0:
                done.add(g)
                continue
            grad = gsum / W + l2 * pen * beta[g]
            hess = hsum / W + np.diag(l2 * pen) + np.eye(d) * 1e-12
            try:
                step = np.linalg.solve(hess, grad)
            except np.linalg.LinAlgError:
                step = np.linalg.lstsq(hess, grad, rcond=None)[0]
            # Damp very large steps (separable data) to keep the iteration stable.
            size = float(np.max(np.abs(step))) if step.size else 0.0
            if size > 5.0:
                step = step * (5.0 / size)
            beta[g] = beta[g] - step
            if size < tol:
                done.add(g)
        active -= done
    return beta


def _sql_moments(spark, rows, by, d, x, label, w, beta, active, beta_schema, pairs):
    """Gradient and Hessian sums per group as one SQL aggregate (small d)."""
    coef = spark.createDataFrame([(*g, [float(v) for v in beta[g]]) for g in active], beta_schema)
    # One coefficient row per active group: a bounded broadcast.
    j = rows.join(F.broadcast(coef), on=by, how="inner")
    q = sigmoid(_dot(x, "_beta", d))
    r = w * (q - F.col(label))
    h = w * q * (F.lit(1.0) - q)
    aggs = [F.sum(w).alias("_W")]
    aggs += [F.sum(r * F.col(x)[a]).alias(f"_g{a}") for a in range(d)]
    aggs += [F.sum(h * F.col(x)[a] * F.col(x)[b]).alias(f"_h{a}_{b}") for a, b in pairs]
    out = {}
    for s in j.groupBy(*by).agg(*aggs).collect():
        g = tuple(s[c] for c in by)
        hess = np.zeros((d, d))
        for a, b in pairs:
            hess[a, b] = hess[b, a] = float(s[f"_h{a}_{b}"])
        out[g] = (float(s["_W"]), np.array([float(s[f"_g{a}"]) for a in range(d)]), hess)
    return out


def moment_sums(rows, by, d, x, label, weight, beta, active):
    """Gradient and Hessian sums per group from vectorized partial sums.

    Each Arrow batch contributes ``X^T (w (q - y))`` and ``X^T diag(w q(1-q)) X``
    per group, computed with NumPy; the partials are exploded by position and
    summed with a grouped aggregate, so only d + d^2 + 1 numbers per group
    reach the Spark driver.
    """
    coefs = {g: np.asarray(beta[g], dtype=float) for g in active}
    cols = [*by, x, label] + ([weight] if weight else [])
    schema = T.StructType(
        [T.StructField("_g", T.ArrayType(T.StringType())), T.StructField("_v", T.ArrayType(T.DoubleType()))]
    )
    arrow = to_arrow_schema(schema)

    def partial(batches):
        acc: dict[tuple, np.ndarray] = {}
        for batch in batches:
            X_all = batch.column(x).flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
            y_all = batch.column(label).to_numpy(zero_copy_only=False).astype(float)
            w_all = batch.column(weight).to_numpy(zero_copy_only=False).astype(float) if weight else np.ones(len(batch))
            for g, idx in batch.select(by).to_pandas().groupby(by).indices.items():
                g = tuple(g) if isinstance(g, tuple) else (g,)
                if g not in coefs:
                    continue
                X, y, w = X_all[idx], y_all[idx], w_all[idx]
                q = 1.0 / (1.0 + np.exp(-np.clip(X @ coefs[g], -500, 500)))
                vec = np.concatenate([[w.sum()], X.T @ (w * (q - y)), ((X * (w * q * (1 - q))[:, None]).T @ X).ravel()])
                acc[g] = acc[g] + vec if g in acc else vec
        if acc:
            sums = [[[str(v) for v in g] for g in acc], [v.tolist() for v in acc.values()]]
            yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(sums, arrow)], schema=arrow)

    parts = rows.select(*cols).mapInArrow(partial, schema)
    summed = (
        parts.select("_g", F.posexplode("_v").alias("_i", "_x"))
        .groupBy("_g", "_i")
        .agg(F.sum("_x").alias("_s"))
        .collect()
    )
    key_of = {tuple(str(v) for v in g): g for g in active}
    vecs: dict[tuple, np.ndarray] = {}
    for r in summed:
        g = key_of.get(tuple(r["_g"]))
        if g is None:
            continue
        vecs.setdefault(g, np.zeros(1 + d + d * d))[int(r["_i"])] = float(r["_s"])
    return {g: (v[0], v[1 : 1 + d], v[1 + d :].reshape(d, d)) for g, v in vecs.items()}


def _spark_type(name: str) -> T.DataType:
    return {
        "int": T.IntegerType(),
        "bigint": T.LongType(),
        "string": T.StringType(),
        "double": T.DoubleType(),
        "smallint": T.ShortType(),
    }.get(name, T.StringType())


def fit_platt(spark: SparkSession, scores: DataFrame, by: Sequence[str] = ("year", "model"), tol: float = 1e-12) -> DataFrame:
    """Platt parameters ``(a, b)`` per group, solved to convergence.

    Minimizes the unweighted mean log loss of ``s(a logit(p) + b)`` with p
    clipped to [1e-9, 1 - 1e-9]. Starts from the identity (a=1, b=0).
    """
    by = list(by)
    p = clip_probability(F.col("score"))
    rows = scores.select(*by, F.array(logit(p), F.lit(1.0)).alias("_x"), F.col("label").cast("double").alias("_y"))
    rows = rows.persist()
    try:
        groups = [tuple(r) for r in rows.select(*by).distinct().collect()]
        fit = newton_logistic(spark, rows, by, 2, init={g: [1.0, 0.0] for g in groups}, tol=tol, max_iter=100)
    finally:
        rows.unpersist()
    types = dict(scores.dtypes)
    schema = T.StructType(
        [T.StructField(c, _spark_type(types[c])) for c in by] + [T.StructField("a", T.DoubleType()), T.StructField("b", T.DoubleType())]
    )
    return spark.createDataFrame([(*g, float(v[0]), float(v[1])) for g, v in sorted(fit.items())], schema)


def calibrate(scores: DataFrame, params: DataFrame, by: Sequence[str] = ("year", "model"), out: str = "calibrated") -> DataFrame:
    """Apply Platt parameters: ``s(a ln(p/(1-p)) + b)`` with p clipped."""
    p = clip_probability(F.col("score"))
    # Parameters are one row per (year, model): a bounded broadcast.
    j = scores.join(F.broadcast(params.select(*by, "a", "b")), on=list(by), how="inner")
    return j.withColumn(out, sigmoid(F.col("a") * logit(p) + F.col("b"))).drop("a", "b")


def weighted_log_loss(
    scored: DataFrame, weights: DataFrame, coefs: DataFrame, by: Sequence[str] = ("year",), eps: float = 1e-9
) -> DataFrame:
    """``sum(w * -(y ln(p+eps) + (1-y) ln(1-p+eps)))/sum(w) + sum(slope^2)/(2n)``.

    ``scored`` holds train rows with ``score`` and ``label``; ``weights`` the
    class weights; ``coefs`` rows of (year, term, coef) with an 'intercept'.
    """
    by = list(by)
    j = scored.join(F.broadcast(weights.select(*by, F.col(spec.TARGET).alias("label"), "weight")), on=[*by, "label"])
    ll = -(F.col("label") * F.log(F.col("score") + F.lit(eps)) + (F.lit(1) - F.col("label")) * F.log(F.lit(1.0) - F.col("score") + F.lit(eps)))
    agg = j.groupBy(*by).agg((F.sum(F.col("weight") * ll) / F.sum("weight")).alias("_ll"), F.count(F.lit(1)).alias("_n"))
    pen = coefs.where(F.col("term") != "intercept").groupBy(*by).agg(F.sum(F.col("coef") * F.col("coef")).alias("_ss"))
    out = agg.join(pen, on=by, how="left")
    return out.select(*by, (F.col("_ll") + F.coalesce(F.col("_ss"), F.lit(0.0)) / (F.lit(2.0) * F.col("_n"))).alias("loss"))


def newton_numpy(X: np.ndarray, y: np.ndarray, w: np.ndarray, l2: float, pen: np.ndarray, beta0: np.ndarray, tol: float = 1e-10, max_iter: int = 100) -> np.ndarray:
    """The same objective as ``newton_logistic`` for one in-memory group."""
    beta = beta0.astype(float).copy()
    W = w.sum()
    for _ in range(max_iter):
        z = np.clip(X @ beta, -500, 500)
        q = 1.0 / (1.0 + np.exp(-z))
        grad = X.T @ (w * (q - y)) / W + l2 * pen * beta
        hess = (X * (w * q * (1 - q))[:, None]).T @ X / W + np.diag(l2 * pen) + np.eye(len(beta)) * 1e-12
        step = np.linalg.solve(hess, grad)
        size = float(np.max(np.abs(step)))
        if size > 5.0:
            step *= 5.0 / size
        beta -= step
        if size < tol:
            break
    return beta


def bootstrap_slopes_fn(features: Sequence[str], l2: float, init: Mapping[int, Sequence[float]]):
    """Per-(year, b) refit of slopes on a resample, class weights recomputed."""
    feats = list(features)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        year = int(pdf["year"].iloc[0])
        b = int(pdf["b"].iloc[0])
        times = pdf["times"].to_numpy(dtype=float)
        y = pdf["label"].to_numpy(dtype=float)
        X = np.column_stack([np.vstack(pdf["x"].to_numpy()), np.ones(len(pdf))])
        n = times.sum()
        n1 = max(times[y == 1].sum(), 1.0)
        n0 = max(times[y == 0].sum(), 1.0)
        w = times * np.where(y == 1, n / (2 * n1), n / (2 * n0))
        pen = np.array([1.0] * len(feats) + [0.0])
        beta0 = np.asarray(init.get(year, np.zeros(len(feats) + 1)), dtype=float)
        beta = newton_numpy(X, y, w, l2, pen, beta0)
        return pd.DataFrame(
            {"year": year, "b": b, "feature": feats, "slope": beta[: len(feats)], "resample_size": int(n)}
        )

    return run
