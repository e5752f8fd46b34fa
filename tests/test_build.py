"""Builds from yearly text files, and builds in which a year is broken."""

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import SMALL, rows
from loanlens.operators import prepare as P
from loanlens.plans import build as B
from loanlens.sources import ledger
from loanlens.sources.registers import load_table, read_register_csv


@pytest.fixture(scope="module")
def registers(spark):
    return (
        load_table(spark, SMALL, "lar_legacy").where("year IN (2009, 2010)"),
        load_table(spark, SMALL, "lar_modern").where("year = 2020"),
        load_table(spark, SMALL, "codebook"),
    )


def test_a_broken_year_stops_no_other_and_only_it_is_left(spark, registers):
    legacy, modern, codebook = registers
    out = tempfile.mkdtemp(prefix="build-test-")
    bad = F.when(F.col("year") == 2010, F.raise_error(F.lit("broken file"))).otherwise(F.col("action_taken"))
    with pytest.raises(B.BuildError, match="2010"):
        B.build_model_tables(spark, legacy.withColumn("action_taken", bad), modern, codebook, out)
    paths = B.BuildPaths(out)
    runs = ledger.read_runs(spark, paths.ledger)
    assert rows(runs, "year", "status") == [(2009, "ok"), (2010, "failed"), (2020, "ok")]
    left = ledger.pending_stage_years(spark, runs, [2009, 2010, 2020], ["build"]).where("todo")
    assert rows(left, "year") == [(2010,)]
    B.build_model_tables(spark, legacy, modern, codebook, out)
    expected = P.prepare(legacy, modern, codebook)
    assert rows(B.read_model_table(spark, paths), "year", "app_id") == rows(expected, "year", "app_id")


def test_text_files_without_ids_keep_every_record(spark, registers):
    legacy, modern, codebook = registers
    folder = tempfile.mkdtemp(prefix="files-test-")

    def files(raw, years):
        for year in years:
            part = raw.where(F.col("year") == year).drop("year", "app_id", "filed_at")
            # Columns in another order each year, as headers changed over time.
            names = sorted(part.columns, reverse=year % 2 == 0)
            part.select(*names).write.csv(f"{folder}/year_{year}.csv", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        return read_register_csv(spark, [f"{folder}/year_{year}.csv" for year in years])

    paths = B.build_model_tables(spark, files(legacy, [2009, 2010]), files(modern, [2020]), codebook, f"{folder}/out")
    harmonized = P.harmonize(P.read_legacy(legacy), P.read_modern(modern), codebook)
    columns = [c for c in P.MODEL_COLUMNS if c != "app_id"]
    key = lambda row: tuple((v is not None, v) for v in row)
    found, expected = (sorted((tuple(r) for r in df.select(*columns).collect()), key=key) for df in (B.read_model_table(spark, paths), P.clean(harmonized)))
    assert found == expected
    both = B.read_model_table(spark, paths).join(B.read_protected_table(spark, paths), ["year", "app_id"])
    assert both.count() == both.select("app_id").distinct().count() == len(expected)
