"""Restartable stages on one ledger: by themselves, in builds from files and in the whole audit."""

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import SMALL, rows
from loanlens.operators import challenger as CH
from loanlens.operators import prepare as P
from loanlens.plans import file_build as FB
from loanlens.plans import full_audit as FA
from loanlens.plans.stages import Outcome, StageStore
from loanlens.sources.registers import load_table

YEARS = [2009, 2012, 2020]


@pytest.fixture
def store(spark):
    return StageStore(spark, tempfile.mkdtemp(prefix="stages-test-"))


@pytest.fixture(scope="module")
def registers(spark):
    chosen = F.col("year").isin(YEARS)
    return load_table(spark, SMALL, "lar_legacy").where(chosen), load_table(spark, SMALL, "lar_modern").where(chosen), load_table(spark, SMALL, "codebook")


def test_a_result_is_visible_only_with_its_entry(spark, store):
    tried = []

    def work(value, broken=()):
        def run(years, folder):
            tried.append(list(years))
            spark.createDataFrame([(y, value) for y in years], "year int, value string").write.parquet(f"{folder}/table")
            if set(broken) & set(years):
                raise RuntimeError("stopped after writing")
            return {y: Outcome(1) for y in years}

        return run

    seen = lambda: rows(store.read("first", "table"), "year", "value")
    assert store.run("first", [1, 2, 3, 4], work("a", broken=[3])) == {1: "ok", 2: "ok", 3: "failed", 4: "ok"}
    assert seen() == [(1, "a"), (2, "a"), (4, "a")]
    assert store.run("next", [1, 2, 3], work("n"), needs=("first",)) == {1: "ok", 2: "ok", 3: "failed"}
    tried.clear()
    assert store.run("first", [1, 2, 3, 4], work("b")) == {3: "ok"} and tried == [[3]]
    assert seen() == [(1, "a"), (2, "a"), (3, "b"), (4, "a")]
    assert store.run("first", [1, 2], work("c", broken=[2]), force=True) == {1: "ok", 2: "failed"}
    assert seen() == [(1, "c"), (2, "a"), (3, "b"), (4, "a")]
    assert store.runs().where("status = 'failed' AND stage = 'first'").count() == 2


def write_files(folder, registers, drop=()):
    """Two files a year, whose columns stand in different orders; one action column may be left out."""
    for register in registers:
        for year in YEARS:
            part = register.where(F.col("year") == year).drop("year", "app_id", "filed_at")
            if year in drop:
                part = part.drop("action_taken")
            for half in (0, 1):
                some = part.where(F.pmod(F.xxhash64(*part.columns), F.lit(2)) == half)
                if some.count():
                    some.select(*sorted(part.columns, reverse=half == 1)).write.csv(
                        f"{folder}/year_{year}_{half}.csv", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
                    )


def test_builds_from_files_go_on_past_missing_and_broken_years(spark, store, registers):
    legacy, modern, codebook = registers
    folder = tempfile.mkdtemp(prefix="files-test-")
    write_files(f"{folder}/broken", (legacy, modern), drop=[2020])
    write_files(f"{folder}/whole", (legacy, modern))
    expected = P.clean(P.harmonize(P.read_legacy(legacy), P.read_modern(modern), codebook))
    size = {r["year"]: r["count"] for r in expected.groupBy("year").count().collect()}
    build = lambda name, force=False: rows(FB.build_from_folder(store, f"{folder}/{name}", codebook, [2009, 2011, 2012, 2020], force), "year", "status", "rows_out")
    assert build("broken") == [(2009, "built", size[2009]), (2011, "missing", 0), (2012, "built", size[2012]), (2020, "failed", 0)]
    assert build("whole") == [(2009, "skipped", size[2009]), (2011, "missing", 0), (2012, "skipped", size[2012]), (2020, "built", size[2020])]
    assert build("whole", True) == [(2009, "built", size[2009]), (2011, "missing", 0), (2012, "built", size[2012]), (2020, "built", size[2020])]
    found = FB.built_rows(store)
    columns = [c for c in P.PREPARED_COLUMNS if c != "app_id"]
    assert found.select(*columns).exceptAll(expected.select(*columns)).count() == 0
    assert found.count() == found.select("row_id").distinct().count() == sum(size.values())
    assert rows(store.runs().where("year = 2020"), "status") == [("failed",), ("ok",), ("ok",)]


def test_a_restarted_audit_runs_only_what_is_left(spark, store, registers):
    legacy, modern, codebook = registers
    pairs = spark.createDataFrame([("early", 2009, 2012), ("late", 2012, 2020)], "comparison string, year_a int, year_b int")
    groups = load_table(spark, SMALL, "group_pairs").select("attribute", "majority_group", "minority_group").distinct()
    labels = load_table(spark, SMALL, "feature_labels")
    settings = CH.TrainSettings(max_rounds=2)
    run = lambda early: FA.run_audit(store, early, modern, codebook, labels, pairs, groups, settings=settings)
    # One year arrives with denied applications only, so that no model can be fitted.
    one_label = legacy.where("year <> 2012 OR action_taken = '3'")
    assert run(one_label)["scorecard"] == {2009: "ok", 2012: "failed", 2020: "ok"}
    report = {(r["stage"], r["year"]): r for r in FA.audit_report(store).collect()}
    assert len(report) == 15 and len({r["run_id"] for r in report.values()}) == 15
    assert {k for k, r in report.items() if r["status"] == "failed"} == {(s, 2012) for s in ("scorecard", "challenger", "explain", "audit")}
    for year in (2009, 2020):
        sizes = {report[stage, year]["rows_out"] for stage in ("build", "scorecard", "challenger", "explain")}
        assert len(sizes) == 1 and report["audit", year]["rows_out"] == 2 * groups.count()
        assert 0 <= report["scorecard", year]["test_auc"] <= 1 and report["build", year]["test_auc"] is None
    store.run("build", [2012], lambda years, folder: {2012: "withdrawn"}, force=True)
    again = run(legacy)
    assert again["build"] == {} and set(again["scorecard"]) == {2012}
