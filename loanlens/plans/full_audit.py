"""The whole audit of every year, from raw registers to drift and fairness.

Five stages run in order for all years that still lack them: the build with
its split, the scorecard, the challenger, the challenger's explanation and the
audit of both models. They share one ledger, so a restart goes on with the
stages and years that have no ``ok`` entry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens import spec
from loanlens.operators import challenger as CH
from loanlens.operators import drift as D
from loanlens.operators import explain as E
from loanlens.operators import fairness as G
from loanlens.operators import metrics as M
from loanlens.operators import sampling as S
from loanlens.plans import audit as AU
from loanlens.plans import build as B
from loanlens.plans import challenger as CJ
from loanlens.plans import scorecard as SC
from loanlens.plans.stages import Outcome, StageStore
from loanlens.sources import ledger
from loanlens.sources.tables import write_partitioned, write_table

SPLITS = ("train", "test", "calibration")
SCORE_COLUMNS = ("year", "app_id", "model", "split", "label", "score")


def split_sizes(modeled: DataFrame) -> dict[int, dict[str, float]]:
    """Rows per split of each year, and the fewest rows that a label has in a split."""
    cell = lambda s, y: F.count_if((F.col("split") == s) & (F.col(spec.TARGET) == y))
    counts = modeled.groupBy("year").agg(
        *[F.count_if(F.col("split") == s).alias(f"n_{s}") for s in SPLITS], F.least(*[cell(s, y) for s in SPLITS for y in (0, 1)]).alias("fewest_of_a_label")
    )
    return {r["year"]: {k: v for k, v in r.asDict().items() if k != "year"} for r in counts.collect()}


def _fit(store: StageStore, batch: list[int], write_scores: Callable[[DataFrame], str]) -> dict[int, Outcome | str]:
    """Fit a model to the years of ``batch`` that have both labels in every split; ``write_scores`` returns the scores' path."""
    modeled = store.read("build", "modeled", batch)
    sizes = split_sizes(modeled)
    able = [y for y in batch if sizes[y]["fewest_of_a_label"]]
    unable = {y: "a split lacks approved or denied applications" for y in batch if y not in able}
    if not able:
        return unable
    scores = store.spark.read.parquet(write_scores(modeled.where(F.col("year").isin(able))))
    test = scores.where(F.col("split") == "test")
    counted = scores.groupBy("year").agg(F.count(F.lit(1)).alias("rows"))
    report = counted.join(M.auc_gini(test), on="year").join(M.ks_statistic(test).select("year", "ks"), on="year")
    return unable | {r["year"]: Outcome(r["rows"], {"auc": r["auc"], "ks": r["ks"], **sizes[r["year"]]}) for r in report.collect()}


def run_audit(
    store: StageStore,
    legacy: DataFrame,
    modern: DataFrame,
    codebook: DataFrame,
    labels: DataFrame,
    year_pairs: DataFrame,
    group_pairs: DataFrame,
    years: Iterable[int] | None = None,
    force: bool = False,
    config: CH.NetConfig = CH.NetConfig(),
    settings: CH.TrainSettings = CH.TrainSettings(),
) -> dict[str, dict[int, str]]:
    """Run what is left of the audit; returns the status of every stage and year tried.

    ``years`` are those of the registers by default. A year that fails in one
    stage fails in the later ones, too, and stops no other year.
    """
    spark = store.spark
    if years is None:
        found = legacy.select("year").union(modern.select("year")).distinct().collect()
        years = [r["year"] for r in found if r["year"] is not None]
    years = sorted(set(int(y) for y in years))

    def build(batch: list[int], folder: str) -> dict[int, Outcome]:
        paths = B.BuildPaths(folder)
        counts = B.build_years(spark, legacy, modern, codebook, paths, batch)
        write_partitioned(S.stratified_split(B.read_model_table(spark, paths)), f"{folder}/modeled")
        sizes = split_sizes(spark.read.parquet(f"{folder}/modeled"))
        return {y: Outcome(n, sizes.get(y, {})) for y, n in counts.items()}

    def scorecard(batch: list[int], folder: str) -> dict[int, Outcome | str]:
        return _fit(store, batch, lambda modeled: SC.fit_and_score(spark, modeled, folder).scores)

    def challenger(batch: list[int], folder: str) -> dict[int, Outcome | str]:
        return _fit(store, batch, lambda modeled: CJ.train_and_score(spark, modeled, folder, config, settings).scores)

    def explain(batch: list[int], folder: str) -> dict[int, Outcome]:
        model = store.read("build", "model_table", batch)
        write_table(S.sample_rows(model), f"{folder}/sample")
        sample = spark.read.parquet(f"{folder}/sample")
        # The challenger's folders hold one or more years each.
        held: dict[str, list[int]] = {}
        for year, path in store.folders("challenger").items():
            if year in batch:
                held.setdefault(path, []).append(year)
        for path, some in held.items():
            write_partitioned(CJ.explain_sample(spark, CJ.ChallengerPaths(path), sample.where(F.col("year").isin(some))), f"{folder}/attributions")
        attributions = spark.read.parquet(f"{folder}/attributions")
        write_table(E.bootstrap_importance(attributions), f"{folder}/replicates")
        replicates = spark.read.parquet(f"{folder}/replicates")
        write_table(E.importance_summary(replicates, attributions, labels), f"{folder}/importance")
        write_table(E.local_examples(attributions, model), f"{folder}/local_examples")
        counts = attributions.groupBy("year").agg(F.count_distinct("app_id").alias("n"), F.count_distinct("feature").alias("features")).collect()
        return {r["year"]: Outcome(r["n"], {"features": r["features"]}) for r in counts}

    def audit(batch: list[int], folder: str) -> dict[int, Outcome]:
        both = store.read("scorecard", "scores").select(*SCORE_COLUMNS).unionByName(store.read("challenger", "scores").select(*SCORE_COLUMNS))
        test = both.where(F.col("split") == "test")
        mine = test.where(F.col("year").isin(batch))
        write_table(G.fairness_report(mine, store.read("build", "protected_table", batch), group_pairs), f"{folder}/fairness")
        _write_drift(store, test, year_pairs, batch, folder)
        fairness = spark.read.parquet(f"{folder}/fairness")
        counts = fairness.groupBy("year").agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("four_fifths_compliant")).alias("flagged")).collect()
        return {r["year"]: Outcome(r["n"], {"below_four_fifths": r["flagged"]}) for r in counts}

    trained = CJ.setting_values(config, settings)
    return {
        "build": store.run("build", years, build, params={"seed": spec.SEED}, force=force),
        "scorecard": store.run("scorecard", years, scorecard, ("build",), {"l2": SC.L2, "features": ",".join(SC.FEATURES)}, force),
        "challenger": store.run("challenger", years, challenger, ("build",), trained | {"features": ",".join(SC.FEATURES)}, force),
        "explain": store.run("explain", years, explain, ("challenger",), {"method": "integrated gradients"}, force),
        "audit": store.run("audit", years, audit, ("scorecard", "explain"), {"threshold": 0.5}, force),
    }


def _write_drift(store: StageStore, test: DataFrame, year_pairs: DataFrame, batch: list[int], folder: str) -> None:
    """Drift tables of the pairs that hold a year of ``batch`` and whose years are both explained."""
    known = list(store.folders("explain"))
    inside = lambda years: (F.col("year_a").isin(years), F.col("year_b").isin(years))
    (a, b), (has_a, has_b) = inside(batch), inside(known)
    pairs = year_pairs.where((a | b) & has_a & has_b)
    importance = store.read("explain", "replicates").select("year", "feature", F.col("importance").alias("x"))
    for model in ("scorecard", "challenger"):
        write_table(D.psi_summary(D.psi_bins(test.where(F.col("model") == model), pairs), pairs), f"{folder}/psi/model={model}")
    write_table(AU.audit_summary_job(store.spark, pairs, test.where(F.col("model") == "challenger"), importance, f"{folder}/drift"), f"{folder}/drift_summary")
    write_table(D.iv_shift(store.read("scorecard", "selection"), pairs), f"{folder}/iv_shift")


def audit_report(store: StageStore) -> DataFrame:
    """The latest ledger entry of every stage and year, with the test AUC of the models."""
    auc = F.filter("metrics", lambda m: m["name"] == "auc")
    ok = F.col("status") == "ok"
    return ledger.latest_entries(store.runs()).select(
        "stage", "year", "run_id", "status", F.when(ok, F.col("rows_out")).alias("rows_out"), F.when(ok, F.try_element_at(auc, F.lit(1))["value"]).alias("test_auc")
    )
