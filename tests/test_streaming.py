"""Incremental merge of landed register files, batch and streaming."""

import os
import tempfile

from conftest import SMALL
from loanlens.sources.registers import load_table
from loanlens.streaming import filings as FL


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_stream_of_landed_files_equals_one_shot(spark):
    leg = load_table(spark, SMALL, "lar_legacy")
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing, state, ckpt = (os.path.join(work, n) for n in ("landing", "state", "ckpt"))
    # Two overlapping drops: the second repeats a year, as restated files do.
    leg.where("year < 2012").write.parquet(os.path.join(landing, "drop1"))
    q = FL.stream_register(spark, landing + "/*", leg.schema, "legacy", state, ckpt)
    q.awaitTermination()
    leg.where("year >= 2011").write.parquet(os.path.join(landing, "drop2"))
    q = FL.stream_register(spark, landing + "/*", leg.schema, "legacy", state, ckpt)
    q.awaitTermination()
    assert len(FL.committed_batches(spark, state)) == 2
    merged = FL.latest_filings(FL.read_state(spark, state))
    assert _rows(merged) == _rows(FL.latest_filings(FL.filing_records(leg, "legacy")))


def test_replayed_batches_and_streams_that_share_a_state(spark):
    leg, mod = load_table(spark, SMALL, "lar_legacy"), load_table(spark, SMALL, "lar_modern")
    state = os.path.join(tempfile.mkdtemp(prefix="state-test-"), "state")
    legacy, modern = FL.filing_records(leg, "legacy"), FL.filing_records(mod, "modern")
    FL.merge_batch_into(spark, state, FL.filing_records(leg.where("year < 2012"), "legacy"), 0, "first")
    FL.merge_batch_into(spark, state, modern, 0, "second")
    late = FL.filing_records(leg.where("year >= 2011"), "legacy")
    once = _rows(FL.merge_batch_into(spark, state, late, 1, "first"))
    assert once == _rows(FL.merge_batch_into(spark, state, late, 1, "first"))
    assert len(FL.committed_batches(spark, state)) == 3
    assert once == _rows(legacy.unionByName(modern))


def test_stream_started_afresh_adds_to_the_state(spark):
    leg = load_table(spark, SMALL, "lar_legacy").where("year < 2011")
    work = tempfile.mkdtemp(prefix="stream-test-")
    state = os.path.join(work, "state")
    for n, years in enumerate(("year < 2010", "year = 2010")):
        leg.where(years).write.parquet(os.path.join(work, f"landing{n}", "drop"))
        q = FL.stream_register(spark, os.path.join(work, f"landing{n}", "*"), leg.schema, "legacy", state, os.path.join(work, f"ckpt{n}"))
        q.awaitTermination()
    assert _rows(FL.read_state(spark, state)) == _rows(FL.filing_records(leg, "legacy"))


def test_null_and_empty_text_are_different_records(spark):
    raw = spark.createDataFrame([(1, 2010, None, "1", ""), (1, 2010, None, "1", None)], "app_id long, year int, filed_at timestamp_ntz, action_taken string, loan_amount_000s string")
    assert FL.latest_filings(FL.filing_records(raw, "legacy")).first()["n_records"] == 2
