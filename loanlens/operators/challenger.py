"""The challenger: a bagged ensemble of small neural networks.

Each member is a one-hidden-layer network with a linear skip path,
``f(x) = w2 . tanh(W1 x + b1) + v . x + b2``, on standardized numerics and
one-hot categories, trained on its own stratified bag. All members of all
years train together by damped Gauss-Newton steps, one Spark job a round: a bag
is dealt into parts of bounded size, each part sums the loss, its gradient and
its curvature over its rows, and the steps follow from the sums of all parts. A
network therefore doesn't depend on how its rows are dealt. The Spark driver
only keeps parameter-sized vectors.
Validation AUC is measured every round over all validation rows, and each
member keeps its parameters from the round with the strictly best AUC,
stopping after ``patience`` rounds without gain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from loanlens import spec
from loanlens.operators import encoding as EN
from loanlens.operators import metrics as M


@dataclass(frozen=True)
class NetConfig:
    """Shape and training settings of one network; ``damping`` shortens its first step."""

    hidden: int = 4
    damping: float = 1e-2
    weight_decay: float = 1e-3
    seed: int = spec.SEED


@dataclass(frozen=True)
class TrainSettings:
    max_rounds: int = 25
    patience: int = 10


# ------------------------------------------------------------------ network


def init_params(d: int, cfg: NetConfig) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(cfg.seed)
    h = cfg.hidden
    return {
        "W1": rng.normal(0.0, 1.0 / np.sqrt(max(d, 1)), size=(d, h)),
        "b1": np.zeros(h),
        "w2": rng.normal(0.0, 1.0 / np.sqrt(h), size=h),
        "v": np.zeros(d),
        "b2": np.zeros(1),
    }


def flatten(p: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([p["W1"].ravel(), p["b1"], p["w2"], p["v"], p["b2"]])


def unflatten(vec: np.ndarray, d: int, h: int) -> dict[str, np.ndarray]:
    i = 0
    out = {}
    for name, shape in (("W1", (d, h)), ("b1", (h,)), ("w2", (h,)), ("v", (d,)), ("b2", (1,))):
        size = int(np.prod(shape))
        out[name] = np.asarray(vec[i : i + size]).reshape(shape)
        i += size
    return out


def logits(p: dict[str, np.ndarray], X: np.ndarray) -> np.ndarray:
    return np.tanh(X @ p["W1"] + p["b1"]) @ p["w2"] + X @ p["v"] + p["b2"][0]


def probability(p: dict[str, np.ndarray], X: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(logits(p, X), -500, 500)))


def gradient_sums(p: dict[str, np.ndarray], X: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Summed log loss and its gradient over the rows (flattened like ``flatten``)."""
    a = np.tanh(X @ p["W1"] + p["b1"])
    z = a @ p["w2"] + X @ p["v"] + p["b2"][0]
    q = 1.0 / (1.0 + np.exp(-np.clip(z, -500, 500)))
    eps = 1e-12
    loss = float(-(y * np.log(q + eps) + (1 - y) * np.log(1 - q + eps)).sum())
    r = q - y
    g_w2 = a.T @ r
    g_v = X.T @ r
    g_b2 = np.array([r.sum()])
    da = np.outer(r, p["w2"]) * (1 - a * a)
    g_W1 = X.T @ da
    g_b1 = da.sum(axis=0)
    return loss, np.concatenate([g_W1.ravel(), g_b1, g_w2, g_v, g_b2])


def curvature_sums(p: dict[str, np.ndarray], X: np.ndarray, rows: int = 2048) -> np.ndarray:
    """Gauss-Newton curvature of the summed log loss, a few rows at a time."""
    d, h = p["W1"].shape
    wide, total = d * h, 0.0
    for i in range(0, len(X), rows):
        # Rows lie side by side, so every product runs through memory in order.
        x = np.ascontiguousarray(X[i : i + rows].T)
        a = np.tanh(p["W1"].T @ x + p["b1"][:, None])
        q = 1.0 / (1.0 + np.exp(-np.clip(p["w2"] @ a + p["v"] @ x + p["b2"][0], -500, 500)))
        root = np.sqrt(q * (1 - q))
        inner, x = (1 - a * a) * p["w2"][:, None], x * root
        slopes = np.empty((wide + 2 * h + d + 1, x.shape[1]))
        np.multiply(x[:, None], inner, out=slopes[:wide].reshape(d, h, -1))
        slopes[wide : wide + h], slopes[wide + h : wide + 2 * h] = inner * root, a * root
        slopes[wide + 2 * h : -1], slopes[-1] = x, root
        total = total + slopes @ slopes.T
    return total


def input_gradient(p: dict[str, np.ndarray], X: np.ndarray) -> np.ndarray:
    """d probability / d x for each row."""
    a = np.tanh(X @ p["W1"] + p["b1"])
    z = a @ p["w2"] + X @ p["v"] + p["b2"][0]
    q = 1.0 / (1.0 + np.exp(-np.clip(z, -500, 500)))
    dz = ((1 - a * a) * p["w2"]) @ p["W1"].T + p["v"]
    return (q * (1 - q))[:, None] * dz


# ------------------------------------------------------------------ design


def challenger_encoders(train: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Medians, standardization parameters and vocabularies fitted on train."""
    medians = EN.impute_parameters(train)
    filled = EN.impute_columns(train, medians)
    scale = EN.standardize_parameters(filled)
    vocab = EN.category_vocabulary(train)
    return medians, scale, vocab


def design_rows(rows: DataFrame, medians: DataFrame, scale: DataFrame, vocab: DataFrame) -> DataFrame:
    """Add ``x``: standardized numerics then one-hot categories (per-year width)."""
    filled = EN.impute_columns(rows, medians)
    z = EN.standardize_columns(filled, scale, prefix="z_")
    idx = EN.index_columns(z, vocab, prefix="idx_")
    card = vocab.groupBy("year", "feature").agg(F.count(F.lit(1)).alias("n"))
    wide = card.groupBy("year").agg(
        *[F.first(F.when(F.col("feature") == f, F.col("n")), ignorenulls=True).alias(f"_n{i}") for i, f in enumerate(spec.CATEGORICAL_FEATURES)]
    )
    # One cardinality row per year: a bounded broadcast.
    j = idx.join(F.broadcast(wide), on="year", how="inner")
    parts = [F.array(*[F.col(f"z_{f}") for f in spec.BINNED_FEATURES])]
    for i, f in enumerate(spec.CATEGORICAL_FEATURES):
        code = F.col(f"idx_{f}")
        parts.append(F.transform(F.sequence(F.lit(0), F.col(f"_n{i}") - 1), lambda k, c=code: F.when(k == c, 1.0).otherwise(0.0)))
    return j.withColumn("x", F.concat(*parts))


def feature_slices(vocab_sizes: Sequence[int]) -> list[tuple[str, int, int]]:
    """(feature, start, end) positions of each model feature in ``x``."""
    out = [(f, i, i + 1) for i, f in enumerate(spec.BINNED_FEATURES)]
    pos = len(spec.BINNED_FEATURES)
    for f, n in zip(spec.CATEGORICAL_FEATURES, vocab_sizes):
        out.append((f, pos, pos + n))
        pos += n
    return out


# ------------------------------------------------------------------ training


#: Rows of a bag that one task sums, and partial sums that one task adds up.
PART_ROWS, PART_SUMS = 50_000, 64
#: Damping levels of a step, from bold to careful.
DAMPING = 10.0 ** np.arange(-4, 4)

_PACKED_SCHEMA = T.StructType(
    [
        T.StructField("gid", T.StringType()),
        T.StructField("part", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("flags", T.ArrayType(T.BooleanType())),
        T.StructField("bits", T.BinaryType()),
        T.StructField("reals", T.BinaryType()),
    ]
)
_PACKED_TYPES = [field.type for field in to_arrow_schema(_PACKED_SCHEMA)]
_SUMS_SCHEMA = T.StructType(
    [T.StructField("gid", T.StringType()), T.StructField("part", T.LongType()), T.StructField("sums", T.ArrayType(T.DoubleType()))]
)
_STEPS_SCHEMA = T.StructType(
    [T.StructField("gid", T.StringType()), T.StructField("loss", T.DoubleType()), T.StructField("steps", T.ArrayType(T.DoubleType()))]
)
_PRED_SCHEMA = T.StructType(
    [T.StructField("gid", T.StringType()), T.StructField("label", T.IntegerType()), T.StructField("score", T.DoubleType())]
)


@dataclass
class Progress:
    """Where the training of one network stands: its parameters, the steps it can take next and its best round."""

    params: np.ndarray
    level: int
    loss: float = np.inf
    steps: np.ndarray | None = None
    auc: float = 0.5
    best: np.ndarray | None = None
    best_auc: float = -np.inf
    best_round: int = 0

    def next_point(self) -> np.ndarray:
        return self.params if self.steps is None else self.params + self.steps[self.level]

    def judge(self, loss: float, steps: np.ndarray) -> bool:
        """Take the next point if its loss is lower, else be more careful from the old one."""
        if not loss < self.loss:
            self.level = min(self.level + 1, len(DAMPING) - 1)
            return False
        self.params, self.level = self.next_point(), self.level if self.steps is None else max(self.level - 1, 0)
        self.loss, self.steps = loss, steps
        return True


def damped_steps(sums: np.ndarray, p: np.ndarray, shape: tuple[int, int], decay: float) -> tuple[float, np.ndarray]:
    """Penalized mean loss at ``p`` and the step from there for each damping level.

    ``sums`` holds the rows, their loss, gradient and upper half of the curvature.
    """
    k = len(p)
    penalty = decay * flatten({name: np.full_like(v, name not in ("b1", "b2")) for name, v in unflatten(p, *shape).items()})
    half = np.zeros((k, k))
    half[np.triu_indices(k)] = sums[k + 2 :] / sums[0]
    sizes, axes = np.linalg.eigh(half + np.triu(half, 1).T + np.diag(penalty))
    slope = axes.T @ (sums[2 : k + 2] / sums[0] + penalty * p)
    steps = -(slope / (np.maximum(sizes, 0) + DAMPING[:, None])) @ axes.T
    return float(sums[1] / sums[0] + (penalty * p * p).sum() / 2), steps


def pack_rows(table: np.ndarray) -> tuple[int, list[bool], bytes, bytes]:
    """A matrix without loss, as its height, which columns hold only 0 and 1, their bits, and the other columns."""
    flags = ((table == 0) | (table == 1)).all(axis=0)
    return len(table), flags.tolist(), np.packbits(table[:, flags].astype(bool)).tobytes(), table[:, ~flags].tobytes()


def unpack_rows(rows: int, flags: Sequence[bool], bits: bytes, reals: bytes) -> np.ndarray:
    """The matrix that ``pack_rows`` was given."""
    flags = np.asarray(flags, dtype=bool)
    table = np.empty((rows, len(flags)))
    table[:, flags] = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=rows * int(flags.sum())).reshape(rows, -1)
    table[:, ~flags] = np.frombuffer(reals).reshape(rows, -1)
    return table


def train_round(
    parts: DataFrame, n_parts: int, points: dict[str, np.ndarray], shapes: dict[str, tuple[int, int]], configs: dict[str, NetConfig], bag_of: dict[str, str]
) -> dict[str, tuple[float, np.ndarray]]:
    """Loss and next steps of every network at its point, from sums over all rows of its bag."""
    readers: dict[str, list[str]] = {}
    for gid in points:
        readers.setdefault(bag_of[gid], []).append(gid)

    def summed(pdf: pd.DataFrame) -> pd.DataFrame:
        table = np.vstack([unpack_rows(*packed) for packed in zip(*(pdf[c] for c in ("rows", "flags", "bits", "reals")))])
        X, y = np.ascontiguousarray(table[:, :-1]), table[:, -1]
        gids, found = readers[pdf["gid"].iloc[0]], []
        for gid in gids:
            p = unflatten(points[gid], *shapes[gid])
            loss, gradient = gradient_sums(p, X, y)
            found.append(np.concatenate([[len(y), loss], gradient, curvature_sums(p, X)[np.triu_indices(len(gradient))]]))
        return pd.DataFrame({"gid": gids, "part": pdf["part"].iloc[0], "sums": found})

    def added(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"gid": pdf["gid"].iloc[:1], "part": pdf["part"].iloc[:1] // PART_SUMS, "sums": [sum(pdf["sums"])]})

    def solved(pdf: pd.DataFrame) -> pd.DataFrame:
        gid = pdf["gid"].iloc[0]
        loss, steps = damped_steps(sum(pdf["sums"]), points[gid], shapes[gid], configs[gid].weight_decay)
        return pd.DataFrame({"gid": [gid], "loss": [loss], "steps": [steps.ravel()]})

    sums = parts.where(F.col("gid").isin(list(readers))).groupBy("gid", "part").applyInPandas(summed, _SUMS_SCHEMA)
    while n_parts > PART_SUMS:
        sums = sums.groupBy("gid", F.floor(F.col("part") / PART_SUMS)).applyInPandas(added, _SUMS_SCHEMA)
        n_parts = -(-n_parts // PART_SUMS)
    # The sums are small, but solving takes time: a given number of tasks keeps Spark from putting all networks into one.
    dealt = sums.repartition(parts.sparkSession.sparkContext.defaultParallelism, "gid")
    found = dealt.groupBy("gid").applyInPandas(solved, _STEPS_SCHEMA).collect()
    return {r["gid"]: (r["loss"], np.reshape(r["steps"], (len(DAMPING), -1))) for r in found}


def dealt_parts(bags: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Training rows dealt into parts, as many per member as its rows need.

    Every round reads all parts, so the inputs and labels of each are packed into
    one row: one-hot inputs take a bit, and no round turns rows into a matrix again.
    """

    def packed(pdf: pd.DataFrame) -> pd.DataFrame:
        table = np.column_stack([np.vstack(pdf["x"].to_numpy()), pdf["label"].to_numpy(dtype=float)])
        return pd.DataFrame([(pdf["gid"].iloc[0], pdf["part"].iloc[0], *pack_rows(table))], columns=_PACKED_SCHEMA.names)

    sizes = bags.groupBy("gid").agg(F.ceil(F.count(F.lit(1)) / part_rows).alias("n"))
    # One size row per member: a bounded broadcast.
    dealt = bags.join(F.broadcast(sizes), "gid").select("gid", F.pmod(F.xxhash64("x", "label"), F.col("n")).alias("part"), "x", "label")
    packs = dealt.groupBy("gid", "part").applyInPandas(packed, _PACKED_SCHEMA)
    return packs.repartition(bags.sparkSession.sparkContext.defaultParallelism * 2, "gid", "part")


def inputs_by_key(batch: pa.RecordBatch, key: str) -> Iterator[tuple[object, pa.RecordBatch, np.ndarray]]:
    """For each ``key`` value in a batch: the value, its rows and the matrix of their inputs ``x``."""
    values = batch.column(key)
    for value in pc.unique(values.drop_null()):
        own = batch.filter(pc.equal(values, value))
        yield value.as_py(), own, own.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(own), -1)


def packed_batches(rows: DataFrame, key: str) -> DataFrame:
    """Rows (``key``, x, label) packed where they are, a row per batch and ``key`` value, which becomes ``gid``."""

    def run(batches):
        for batch in batches:
            packs = [(k, 0, *pack_rows(np.column_stack([X, own.column("label").to_numpy(zero_copy_only=False)]))) for k, own, X in inputs_by_key(batch, key)]
            if packs:
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*packs), _PACKED_TYPES)], names=_PACKED_SCHEMA.names)

    return rows.select(F.col(key).cast("string").alias(key), "x", F.col("label").cast("double")).mapInArrow(run, _PACKED_SCHEMA)


def predict_members(packs: DataFrame, members: dict[str, np.ndarray], dims: dict[str, tuple[int, int]], route: dict[str, list[str]]) -> DataFrame:
    """Each packed row scored by every member routed to its key: (gid, label, score)."""
    nets = {g: unflatten(v, *dims[g]) for g, v in members.items()}

    def run(batches):
        for pdf in batches:
            for k, *packed in zip(*(pdf[c] for c in ("gid", "rows", "flags", "bits", "reals"))):
                gids = [g for g in route.get(k, []) if g in nets]
                if gids:
                    table = unpack_rows(*packed)
                    X, label = np.ascontiguousarray(table[:, :-1]), table[:, -1].astype("int32")
                    for g in gids:
                        yield pd.DataFrame({"gid": g, "label": label, "score": probability(nets[g], X)})

    return packs.mapInPandas(run, _PRED_SCHEMA)


def train_networks(
    spark: SparkSession,
    bags: DataFrame,
    validation: DataFrame,
    configs: dict[str, NetConfig],
    dims: dict[str, int],
    route: dict[str, list[str]],
    key: str = "year",
    settings: TrainSettings = TrainSettings(),
    bag_of: dict[str, str] | None = None,
    keep: Callable[[int, dict[str, float]], set[str]] | None = None,
    part_rows: int = PART_ROWS,
) -> tuple[dict[str, np.ndarray], list[tuple[str, int, float]]]:
    """Train every network together; return best parameters and the AUC history.

    ``bags`` holds (gid, x, label) training rows, ``validation`` holds
    (key, x, label) rows scored by the networks listed in ``route[key]``.
    History rows are (gid, round, validation AUC). Networks that share a bag
    name it in ``bag_of``. ``keep`` gets the round and each network's best AUC
    so far, and names the networks that go on.
    """
    shapes = {g: (dims[g], configs[g].hidden) for g in configs}
    bag_of = bag_of or {g: g for g in configs}
    nets = {g: Progress(flatten(init_params(dims[g], c)), int(np.abs(np.log(DAMPING / c.damping)).argmin())) for g, c in configs.items()}
    history: list[tuple[str, int, float]] = []
    active = set(configs)
    bags = dealt_parts(bags, part_rows).persist()
    validation = packed_batches(validation, key).persist()
    try:
        n_parts = (bags.agg(F.max("part")).first()[0] or 0) + 1
        for rnd in range(1, settings.max_rounds + 1):
            if not active:
                break
            found = train_round(bags, n_parts, {g: nets[g].next_point() for g in sorted(active)}, shapes, configs, bag_of)
            moved = {g: nets[g].params for g, (loss, steps) in found.items() if nets[g].judge(loss, steps)}
            if moved:
                for r in M.auc_gini(predict_members(validation, moved, shapes, route), by=["gid"]).collect():
                    nets[r["gid"]].auc = 0.5 if r["auc"] is None else float(r["auc"])
            for g in sorted(active):
                net = nets[g]
                history.append((g, rnd, net.auc))
                if net.auc > net.best_auc:
                    net.best, net.best_auc, net.best_round = net.params, net.auc, rnd
            active = {g for g in active if rnd - nets[g].best_round < settings.patience}
            if keep:
                active &= keep(rnd, {g: net.best_auc for g, net in nets.items()})
    finally:
        bags.unpersist()
        validation.unpersist()
    return {g: net.params if net.best is None else net.best for g, net in nets.items()}, history


# ------------------------------------------------------------------ early stopping and ensembling


def early_stopping(history: DataFrame, patience: int = 10, by: Sequence[str] = ("year", "member")) -> DataFrame:
    """Best round, its AUC and the stopping round from a per-round AUC history.

    Walking rounds in order, the best changes only on a strictly greater AUC;
    the stop round is the first round ``patience`` rounds after the best so
    far, else the last round.
    """
    by = list(by)
    order = Window.partitionBy(*by).orderBy("round")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_max = F.max("auc").over(before)
    new_best = prev_max.isNull() | (F.col("auc") > prev_max)
    walked = history.withColumn("_new", new_best).withColumn(
        "_best_round", F.max(F.when(F.col("_new"), F.col("round"))).over(upto)
    ).withColumn("_best_auc", F.max("auc").over(upto))
    stops = walked.withColumn("_gap", F.col("round") - F.col("_best_round"))
    agg = stops.groupBy(*by).agg(
        F.min(F.when(F.col("_gap") == patience, F.col("round"))).alias("_first_stop"), F.max("round").alias("_last")
    )
    stop = agg.select(*by, F.coalesce("_first_stop", "_last").alias("stop_round"))
    at_stop = stops.join(stop, on=by).where(F.col("round") == F.col("stop_round"))
    return at_stop.select(
        *by,
        F.col("_best_round").cast("int").alias("best_round"),
        F.col("_best_auc").alias("best_auc"),
        F.col("stop_round").cast("int"),
    )


def ensemble_score(member_scores: DataFrame, by: Sequence[str] = ("year", "app_id")) -> DataFrame:
    """Mean member probability and its population sd, per row."""
    return member_scores.groupBy(*by).agg(
        F.avg("p").alias("score"), F.stddev_pop("p").alias("uncertainty"), F.count(F.lit(1)).cast("int").alias("n_members")
    )


_SCORE_FIELDS = [T.StructField("score", T.DoubleType()), T.StructField("uncertainty", T.DoubleType()), T.StructField("n_members", T.IntegerType())]


def score_rows(
    rows: DataFrame, members: dict[str, np.ndarray], dims: dict[str, tuple[int, int]], by_year: dict[int, list[str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Ensemble score and spread for every row in one map-side pass.

    All members of the row's year score it inside the same Arrow batch, so
    the mean and population sd need no shuffle. The columns ``keep`` of the
    rows are passed on, so that callers needn't join the scores with them.
    """
    nets = {g: unflatten(v, *dims[g]) for g, v in members.items()}
    passed = ["year", "app_id", *keep]
    taken = rows.select(F.col("year").cast("int"), "app_id", *keep, "x")
    schema = T.StructType([*(taken.schema[c] for c in passed), *_SCORE_FIELDS])

    def run(batches):
        for batch in batches:
            for year, own, X in inputs_by_key(batch, "year"):
                gids = [g for g in by_year.get(year, []) if g in nets]
                if gids:
                    P = np.vstack([probability(nets[g], X) for g in gids])
                    found = [pa.array(P.mean(axis=0)), pa.array(P.std(axis=0)), pa.array(np.full(len(own), len(gids), dtype="int32"))]
                    yield pa.RecordBatch.from_arrays([*(own.column(c) for c in passed), *found], names=schema.names)

    return taken.mapInArrow(run, schema)


_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(30)
GL_NODES = (_NODES + 1.0) / 2.0
GL_WEIGHTS = _WEIGHTS / 2.0


_ATTR_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("app_id", T.LongType()),
        T.StructField("feature", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("attribution", T.DoubleType()),
    ]
)


def integrated_gradients(
    rows: DataFrame,
    members: dict[str, np.ndarray],
    dims: dict[str, tuple[int, int]],
    by_year: dict[int, list[str]],
    baselines: dict[int, np.ndarray],
    slices: dict[int, list[tuple[str, int, int]]],
) -> DataFrame:
    """Integrated gradients of the members' uncalibrated probability, averaged.

    The path integral uses 30 Gauss-Legendre nodes. One-hot inputs are
    interpolated like numbers and their attributions summed per categorical
    feature, so categories receive credit. ``value`` is the standardized
    input for numerics and null for categories.
    """
    nets = {g: unflatten(v, *dims[g]) for g, v in members.items()}

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            outs = []
            for year, idx in pdf.groupby("year").indices.items():
                year = int(year)
                gids = [g for g in by_year.get(year, []) if g in nets]
                if not gids or year not in baselines:
                    continue
                X = np.vstack(pdf["x"].to_numpy()[idx])
                x0 = baselines[year]
                delta = X - x0
                total = np.zeros_like(X)
                for g in gids:
                    acc = np.zeros_like(X)
                    for t, w in zip(GL_NODES, GL_WEIGHTS):
                        acc += w * input_gradient(nets[g], x0 + t * delta)
                    total += delta * acc
                total /= len(gids)
                ids = pdf["app_id"].to_numpy()[idx]
                for f, a, b in slices[year]:
                    val = X[:, a] if b - a == 1 and f in spec.BINNED_FEATURES else np.full(len(idx), np.nan)
                    outs.append(
                        pd.DataFrame(
                            {"year": np.full(len(idx), year, dtype="int32"), "app_id": ids, "feature": f, "value": val, "attribution": total[:, a:b].sum(axis=1)}
                        )
                    )
            if outs:
                yield pd.concat(outs, ignore_index=True)

    return rows.select(F.col("year").cast("int"), "app_id", "x").mapInPandas(run, _ATTR_SCHEMA)


def member_id(year: Column | int, member: Column | int) -> Column:
    return F.concat_ws("|", F.lit(year).cast("string") if not isinstance(year, Column) else year.cast("string"), F.lit(member).cast("string") if not isinstance(member, Column) else member.cast("string"))


_MEMBER_P_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("app_id", T.LongType()),
        T.StructField("member", T.IntegerType()),
        T.StructField("p", T.DoubleType()),
    ]
)


def member_probabilities(rows: DataFrame, members: dict[str, np.ndarray], dims: dict[str, tuple[int, int]], by_year: dict[int, list[str]]) -> DataFrame:
    """Long table (year, app_id, member, p) of every member's probability."""
    nets = {g: unflatten(v, *dims[g]) for g, v in members.items()}

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            outs = []
            for year, idx in pdf.groupby("year").indices.items():
                X = np.vstack(pdf["x"].to_numpy()[idx])
                ids = pdf["app_id"].to_numpy()[idx]
                for g in by_year.get(int(year), []):
                    if g in nets:
                        outs.append(
                            pd.DataFrame(
                                {"year": np.full(len(idx), int(year), dtype="int32"), "app_id": ids,
                                 "member": np.full(len(idx), int(g.split("|")[1]), dtype="int32"), "p": probability(nets[g], X)}
                            )
                        )
            if outs:
                yield pd.concat(outs, ignore_index=True)

    return rows.select(F.col("year").cast("int"), "app_id", "x").mapInPandas(run, _MEMBER_P_SCHEMA)
