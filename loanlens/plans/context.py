"""Shared inputs of the named queries: source tables and materialized stages.

A ``Context`` ties one input folder to a work folder under the session's
checkpoint directory. Stages that several queries reuse (the model table,
the split, the fixed stand-in scores) are written there once and read back,
which cuts lineage and lets a lost executor recompute from stored files
rather than from the raw scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import spec
from loanlens.operators import prepare as P
from loanlens.operators import sampling as S
from loanlens.operators import explain as E
from loanlens.operators import scoring
from loanlens.plans import build as B
from loanlens.plans import challenger as CJ
from loanlens.plans import scorecard as SC
from loanlens.session import workspace
from loanlens.sources.registers import load_table
from loanlens.sources.tables import write_table


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the (possibly distributed) file system."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def materialize(
    spark: SparkSession,
    path: str,
    make: Callable[[], DataFrame],
    partition_by: Sequence[str] = ("year",),
) -> DataFrame:
    """Read the table at ``path``, writing it from ``make()`` first if absent."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        write_table(make(), path, partition_by)
    return spark.read.parquet(path)


class Context:
    """Input tables of one data folder and the stages built from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    @cached_property
    def root(self) -> str:
        return workspace(self.spark, self.data_dir)

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.data_dir, name)

    @property
    def legacy(self) -> DataFrame:
        return self.table("lar_legacy")

    @property
    def modern(self) -> DataFrame:
        return self.table("lar_modern")

    @property
    def codebook(self) -> DataFrame:
        return self.table("codebook")

    @cached_property
    def build_paths(self) -> B.BuildPaths:
        return B.build_model_tables(self.spark, self.legacy, self.modern, self.codebook, f"{self.root}/build")

    def model(self) -> DataFrame:
        """The written model table: features and target, keyed by (year, app_id)."""
        return B.read_model_table(self.spark, self.build_paths)

    def protected(self) -> DataFrame:
        return B.read_protected_table(self.spark, self.build_paths)

    def funnel(self) -> DataFrame:
        return self.spark.read.parquet(self.build_paths.funnel)

    def modeled(self) -> DataFrame:
        """Model rows with their ``split`` and ``validation`` assignment."""
        return materialize(self.spark, f"{self.root}/model_split", lambda: S.stratified_split(self.model())).select(
            *P.MODEL_COLUMNS, "split", "validation"
        )

    def fixed_scores(self) -> DataFrame:
        """Scores of the fixed stand-in scorecard for every model row."""
        return materialize(
            self.spark, f"{self.root}/scores_fixed", lambda: scoring.fixed_scores(self.modeled())
        ).select(*scoring.SCORE_COLUMNS)

    def test_scores(self) -> DataFrame:
        return self.fixed_scores().where(F.col("split") == "test")

    def sample(self) -> DataFrame:
        """The capped explanation sample (20,000 rows per year) of model rows."""
        return materialize(self.spark, f"{self.root}/sample", lambda: S.sample_rows(self.model()))

    def fixed_reference(self) -> DataFrame:
        """Per-year medians of the fixed scorecard's inputs over the sample."""
        feats = list(scoring.FIXED_WEIGHTS)
        ref = E.reference_point(self.sample(), numeric=feats, categorical=[])
        return ref.groupBy("year").pivot("feature", feats).agg(F.first("numeric_value"))

    def fixed_attributions(self) -> DataFrame:
        """Integrated gradients of the fixed scorecard for every sampled row."""

        def make() -> DataFrame:
            return E.linear_integrated_gradients(
                self.sample(),
                scoring.FIXED_WEIGHTS,
                scoring.FIXED_INTERCEPT,
                self.fixed_reference(),
                centers=scoring.FIXED_CENTERS,
                fill=scoring.FIXED_CENTERS,
            )

        return materialize(self.spark, f"{self.root}/ig_fixed", make).select(*E.ATTR_COLUMNS)

    def fixed_shapley(self) -> DataFrame:
        """Exact Shapley values of the fixed scorecard for the first 500 sampled rows."""

        def make() -> DataFrame:
            s = self.sample()
            feats = list(scoring.FIXED_WEIGHTS)
            explained = s.where(F.col("sample_rank") <= 500).select("year", "app_id", *feats)
            background = s.where(F.col("sample_rank") <= 100).select("year", *feats)
            return E.exact_shapley(explained, background, feats, scoring.fixed_score_of)

        return materialize(self.spark, f"{self.root}/shap_fixed", make)

    @cached_property
    def scorecard(self) -> SC.ScorecardPaths:
        """Outputs of the scorecard job, fitted once per work folder."""
        paths = SC.ScorecardPaths(f"{self.root}/scorecard")
        if not path_exists(self.spark, f"{paths.ledger}/_SUCCESS"):
            SC.scorecard_job(self.spark, self.modeled(), paths.root)
        return paths

    def read(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def scorecard_scores(self) -> DataFrame:
        return self.read(self.scorecard.scores).select("year", "app_id", "model", "split", "label", "score")

    @cached_property
    def challenger(self) -> CJ.ChallengerPaths:
        """Outputs of the challenger job, trained once per work folder."""
        paths = CJ.ChallengerPaths(f"{self.root}/challenger")
        if not path_exists(self.spark, f"{paths.ledger}/_SUCCESS"):
            CJ.challenger_job(self.spark, self.modeled(), paths.root)
        return paths

    def challenger_scores(self) -> DataFrame:
        return self.read(self.challenger.scores).select("year", "app_id", "model", "split", "label", "score", "uncertainty")

    def challenger_attributions(self) -> DataFrame:
        """Shapley values of the challenger's score for every test row."""

        def make() -> DataFrame:
            first = self.sample().where(F.col("sample_rank") <= CJ.BACKGROUND).select("year", "app_id")
            return CJ.explain_scores(self.spark, self.challenger, first)

        return materialize(self.spark, f"{self.root}/challenger_shapley", make).select(*CJ.ATTRIBUTION_COLUMNS)

    def year_pairs(self) -> DataFrame:
        return self.table("year_pairs").select("comparison", F.col("year_a").cast("int"), F.col("year_b").cast("int"))

    def group_pairs(self) -> DataFrame:
        return self.table("group_pairs").select("attribute", "majority_group", "minority_group").distinct()
