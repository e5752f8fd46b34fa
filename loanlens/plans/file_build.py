"""Building the model and protected tables from a folder of yearly text files.

Files arrive year by year, and some are missing or broken. A build takes what
is there, keeps going past the rest and records every requested year; the next
one does only what is left. Records have no ids, so each one counts.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import spec
from loanlens.operators import prepare as P
from loanlens.plans import build as B
from loanlens.plans.stages import Outcome, StageStore
from loanlens.sources import ledger
from loanlens.sources.registers import find_register_files, read_register_csv

STATUS_SCHEMA = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("status", T.StringType()), T.StructField("rows_out", T.LongType())])


def _register(store: StageStore, parts: list[DataFrame], wanted: tuple[str, ...]) -> DataFrame:
    """The files of one layout together; a wanted column that none of them has is null."""
    fields = [T.StructField("year", T.IntegerType()), *[T.StructField(c, T.StringType()) for c in wanted]]
    none = store.spark.createDataFrame([], T.StructType(fields))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, none)


def build_from_folder(store: StageStore, folder: str, codebook: DataFrame, years: Iterable[int] | None = None, force: bool = False) -> DataFrame:
    """Build the requested years (by default all that have files) and report on each.

    Status is ``missing`` without a file, ``skipped`` if an earlier call built
    the year and ``force`` is off, ``failed`` if it can't be built, for example
    without an ``action_taken`` column, else ``built``. ``rows_out`` counts the
    year's rows in the model table afterwards. A year is replaced as a whole or
    not at all. All of it is recorded in the store's ledger.
    """
    files = find_register_files(store.spark, folder)
    years = sorted(files) if years is None else sorted(set(years))

    def build(batch: list[int], out: str) -> dict[int, Outcome | str]:
        raw = {year: read_register_csv(store.spark, files[year]) for year in batch}
        able = [year for year in batch if "action_taken" in raw[year].columns]
        unable = {year: "the register has no action_taken column" for year in batch if year not in able}
        if not able:
            return unable
        legacy = _register(store, [raw[y] for y in able if y < spec.SCHEMA_BREAK_YEAR], spec.LEGACY_WANTED)
        modern = _register(store, [raw[y] for y in able if y >= spec.SCHEMA_BREAK_YEAR], spec.MODERN_WANTED)
        counts = B.build_years(store.spark, legacy, modern, codebook, B.BuildPaths(out), able)
        return unable | {year: Outcome(counts.get(year, 0)) for year in able}

    tried = store.run("build", [year for year in years if year in files], build, params={"folder": folder}, force=force)
    named = {"ok": "built", "failed": "failed"}
    status = {year: named[tried[year]] if year in tried else "skipped" if year in files else "missing" for year in years}
    at = ledger.now()
    store.record([ledger.run_row("build", year, found, at, at, params={"folder": folder}) for year, found in status.items() if year not in tried])
    held = store.folders("build")
    rows = {r["year"]: r["count"] for r in store.read("build", "model_table").groupBy("year").count().collect()} if held else {}
    return store.spark.createDataFrame([(year, found, rows.get(year, 0)) for year, found in status.items()], STATUS_SCHEMA)


def built_rows(store: StageStore) -> DataFrame:
    """Model rows with their protected attributes; ``row_id`` is unique over all years."""
    key = list(spec.KEY)
    both = store.read("build", "model_table").join(store.read("build", "protected_table"), on=key)
    return both.select(*P.PREPARED_COLUMNS).withColumnRenamed("app_id", "row_id")
