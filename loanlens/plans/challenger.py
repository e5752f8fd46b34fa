"""Challenger job: encode, bag, train the ensemble, score and explain.

Per year, numerics are median-imputed and standardized and categories
indexed (all fitted on the training split); five stratified 15% bags of the
non-validation training rows each train one network, seeded 42 + year +
member; the held-out validation rows pick each member's best round. Every
model row is then scored with the mean member probability and its spread.
Fitted encoders and member parameters are written as Parquet tables so
scoring can be repeated without refitting.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import spec
from loanlens.operators import challenger as CH
from loanlens.operators import coalitions as CO
from loanlens.operators import metrics as M
from loanlens.operators import sampling as S
from loanlens.operators.prepare import leakage_guard
from loanlens.session import ship_package
from loanlens.sources import ledger
from loanlens.sources.tables import write_table

MEMBERS = 5
#: Rows of each year that explained applications are compared with.
BACKGROUND = 100
ATTRIBUTION_COLUMNS = ("year", "app_id", "feature", "attribution", "base", "score")


@dataclass(frozen=True)
class ChallengerPaths:
    root: str

    def __getattr__(self, name: str) -> str:
        return f"{self.root}/{name}"


_MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("member", T.IntegerType()),
        T.StructField("d", T.IntegerType()),
        T.StructField("hidden", T.IntegerType()),
        T.StructField("seed", T.IntegerType()),
        T.StructField("damping", T.DoubleType()),
        T.StructField("weight_decay", T.DoubleType()),
        T.StructField("params", T.ArrayType(T.DoubleType())),
    ]
)
_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("member", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("auc", T.DoubleType()),
    ]
)


def _gid(year: int, member: int) -> str:
    return f"{year}|{member}"


def load_members(spark: SparkSession, path: str) -> tuple[dict[str, np.ndarray], dict[str, tuple[int, int]], dict[int, list[str]]]:
    """Member parameters (small: years x members rows) for map-side scoring."""
    params, dims, by_year = {}, {}, {}
    for r in spark.read.parquet(path).collect():
        g = _gid(int(r["year"]), int(r["member"]))
        params[g] = np.asarray(r["params"], dtype=float)
        dims[g] = (int(r["d"]), int(r["hidden"]))
        by_year.setdefault(int(r["year"]), []).append(g)
    return params, dims, by_year


def train_and_score(
    spark: SparkSession,
    modeled: DataFrame,
    out_root: str,
    config: CH.NetConfig = CH.NetConfig(),
    settings: CH.TrainSettings = CH.TrainSettings(),
    members: int = MEMBERS,
) -> ChallengerPaths:
    """Fit encoders and members, write them and the scores of every row."""
    ship_package(spark)
    paths = ChallengerPaths(out_root)
    leakage_guard(modeled)
    train = modeled.where(F.col("split") == "train")
    medians, scale, vocab = CH.challenger_encoders(train)
    write_table(medians, paths.medians)
    write_table(scale, paths.scale)
    write_table(vocab, paths.vocab)
    medians, scale, vocab = (spark.read.parquet(p) for p in (paths.medians, paths.scale, paths.vocab))

    design = CH.design_rows(modeled, medians, scale, vocab).select(
        F.col("year").cast("int"), "app_id", "split", "validation", F.col(spec.TARGET).alias("label"), "x"
    )
    write_table(design, paths.design, ["year"])
    design = spark.read.parquet(paths.design)

    fit_rows = design.where((F.col("split") == "train") & ~F.col("validation"))
    bags = S.stratified_bags(fit_rows.select("year", "app_id", F.col("label").alias(spec.TARGET)), k=members)
    bag_rows = bags.join(fit_rows, on=["year", "app_id"]).select(
        F.concat_ws("|", F.col("year").cast("string"), F.col("bag").cast("string")).alias("gid"), "x", "label"
    )
    write_table(bag_rows, paths.bags)
    bag_rows = spark.read.parquet(paths.bags)
    widths = {int(r["year"]): int(r["d"]) for r in design.groupBy("year").agg(F.max(F.size("x")).alias("d")).collect()}

    configs, dims, route = {}, {}, {}
    for year, d in widths.items():
        for m in range(1, members + 1):
            g = _gid(year, m)
            configs[g] = CH.NetConfig(config.hidden, config.damping, config.weight_decay, spec.SEED + year + m)
            dims[g] = d
            route.setdefault(str(year), []).append(g)
    validation = design.where(F.col("validation")).select("year", "x", "label")
    best, history = CH.train_networks(spark, bag_rows, validation, configs, dims, route, "year", settings)

    member_rows = []
    for g, vec in best.items():
        year, m = (int(v) for v in g.split("|"))
        cfg = configs[g]
        member_rows.append((year, m, dims[g], cfg.hidden, cfg.seed, cfg.damping, cfg.weight_decay, [float(v) for v in vec]))
    write_table(spark.createDataFrame(member_rows, _MEMBER_SCHEMA), paths.members)
    hist_rows = [(int(g.split("|")[0]), int(g.split("|")[1]), r, float(a)) for g, r, a in history]
    write_table(spark.createDataFrame(hist_rows, _HISTORY_SCHEMA), paths.history)

    params, shapes, by_year = load_members(spark, paths.members)
    scored = CH.score_rows(design.where(F.col("app_id").isNotNull()), params, shapes, by_year, keep=("split", "label"))
    out = scored.select("year", "app_id", F.lit("challenger").alias("model"), "split", "label", "score", "uncertainty")
    write_table(out, paths.scores, ["year"])
    return paths


def setting_values(config: CH.NetConfig, settings: CH.TrainSettings, members: int = MEMBERS) -> dict[str, object]:
    """The training settings as the ledger keeps them."""
    return {
        "members": members, "hidden": config.hidden, "damping": config.damping, "weight_decay": config.weight_decay,
        "max_rounds": settings.max_rounds, "patience": settings.patience,
    }


def challenger_job(
    spark: SparkSession,
    modeled: DataFrame,
    out_root: str,
    config: CH.NetConfig = CH.NetConfig(),
    settings: CH.TrainSettings = CH.TrainSettings(),
    members: int = MEMBERS,
) -> ChallengerPaths:
    """Train and score every year, and record its settings and test AUC in the job's ledger."""
    started = ledger.now()
    paths = train_and_score(spark, modeled, out_root, config, settings, members)
    report = M.auc_gini(spark.read.parquet(paths.scores).where(F.col("split") == "test")).collect()
    finished, params = ledger.now(), setting_values(config, settings, members)
    ledger.record_runs(
        spark,
        paths.ledger,
        [ledger.run_row("challenger", int(r["year"]), "ok", started, finished, params=params, metrics={"auc": r["auc"]}) for r in report],
    )
    return paths


def explain_sample(spark: SparkSession, paths: ChallengerPaths, sample: DataFrame) -> DataFrame:
    """Integrated gradients of the ensemble for the rows (``year``, ``app_id``) of ``sample``."""
    members, dims, by_year = load_members(spark, paths.members)
    sizes = vocabulary_sizes(spark, paths)
    rows = spark.read.parquet(paths.design).join(sample.select("year", "app_id"), on=["year", "app_id"], how="left_semi")
    return CH.integrated_gradients(rows, members, dims, by_year, baselines(rows, sizes), {y: CH.feature_slices(s) for y, s in sizes.items()})


def vocabulary_sizes(spark: SparkSession, paths: ChallengerPaths) -> dict[int, list[int]]:
    sizes: dict[int, dict[str, int]] = {}
    for r in spark.read.parquet(paths.vocab).groupBy("year", "feature").agg(F.count(F.lit(1)).alias("n")).collect():
        sizes.setdefault(int(r["year"]), {})[r["feature"]] = int(r["n"])
    return {y: [s.get(f, 0) for f in spec.CATEGORICAL_FEATURES] for y, s in sizes.items()}


def explain_scores(spark: SparkSession, paths: ChallengerPaths, background: DataFrame) -> DataFrame:
    """Shapley values of the ensemble's score for every test row.

    ``background`` names the rows (``year``, ``app_id``) to compare with, a
    bounded number per year.
    """
    design = spark.read.parquet(paths.design)
    known: dict[int, list[list[float]]] = {}
    # The few background rows of each year are sent to every task.
    for r in design.join(F.broadcast(background), on=["year", "app_id"]).orderBy("year", "app_id").select("year", "x").collect():
        known.setdefault(int(r["year"]), []).append(r["x"])
    widths = {year: [1] * len(spec.BINNED_FEATURES) + sizes for year, sizes in vocabulary_sizes(spark, paths).items()}
    params, dims, by_year = load_members(spark, paths.members)
    test = design.where(F.col("split") == "test")
    return CO.challenger_shapley(test, {year: np.array(rows) for year, rows in known.items()}, params, dims, by_year, spec.MODEL_FEATURES, widths)


def baselines(sample_design: DataFrame, vocab_sizes: dict[int, list[int]]) -> dict[int, np.ndarray]:
    """Per-year reference input: median standardized numerics, modal categories.

    Medians come from one grouped percentile per year; modes from counts of
    each one-hot position (ties to the lowest code, which is the smallest text).
    """
    k = len(spec.BINNED_FEATURES)
    med = sample_design.groupBy("year").agg(
        *[F.percentile(F.col("x")[i], F.lit(0.5)).alias(f"m{i}") for i in range(k)]
    ).collect()
    ones = sample_design.select("year", F.posexplode(F.slice("x", F.lit(k + 1), F.greatest(F.size("x") - k, F.lit(0)))).alias("pos", "v")).groupBy("year", "pos").agg(
        F.sum("v").alias("n")
    ).collect()
    counts: dict[int, dict[int, float]] = {}
    for r in ones:
        counts.setdefault(int(r["year"]), {})[int(r["pos"])] = float(r["n"])
    out = {}
    for r in med:
        y = int(r["year"])
        sizes = vocab_sizes.get(y, [])
        x0 = [float(r[f"m{i}"]) if r[f"m{i}"] is not None else 0.0 for i in range(k)]
        pos = 0
        for n in sizes:
            c = [counts.get(y, {}).get(pos + j, 0.0) for j in range(n)]
            onehot = [0.0] * n
            if n:
                onehot[int(np.argmax(c))] = 1.0
            x0 += onehot
            pos += n
        out[y] = np.asarray(x0)
    return out
