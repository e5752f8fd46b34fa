"""The text operators against brute force, on small invented rows with odd ones among them."""

import os
import random

import brute
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanlens.llm import decontaminate, license_notices, line_dedup, parity_join, permutation_index, queries, revisits, secret_parts, sentence_pieces, token_rollup, toxicity
from loanlens.llm.text import slices, stored

SCHEMA = "doc_id long, text string, keep string, block long"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def corpus():
    """Invented texts with copies, near copies, shared lines, nulls, empty and long ones."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice(["ka", "Lo", "mi", "É", "st"]) for _ in range(rng.randint(1, 4)))
    shared = " ".join(word() for _ in range(12))
    texts = [None, "", " \n\t", "one", "ONE", "x" * 5000, "a b", "\n".join([shared] * 3)]
    for _ in range(25):
        words = [word() for _ in range(rng.randint(20, 200))]
        texts.append(" ".join(words) + "\n" + shared + "\nend")
        words[rng.randrange(len(words))] = "edited"
        texts += [" ".join(words), " ".join(words)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", i) for i, t in corpus()], SCHEMA)


def by_id(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


@pytest.mark.parametrize("frequent", [3, 100_000])
def test_line_report(docs, frequent):
    assert by_id(line_dedup.line_report(docs, frequent=frequent)) == brute.line_report(corpus())


def test_dropping_lines_keeps_other_columns(docs):
    kept = line_dedup.drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    want = brute.line_report(corpus())
    for r in kept.collect():
        assert r["keep"] == "clash" and brute.sha(r["text"] or "") == want[r["doc_id"]][2]


def test_contamination(spark, docs):
    items = [(1, corpus()[8][1][40:300]), (2, "edited"), (3, None), (4, "never seen before")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = brute.contamination(corpus(), items)
    assert by_id(decontaminate.contamination_report(docs, bench)) == want
    assert {r["doc_id"] for r in decontaminate.drop_contaminated(docs, bench).collect()} == {d for d, v in want.items() if not v[4]}
    cut = decontaminate.drop_contaminated(docs, bench, spans=True)
    assert {r["doc_id"]: len(brute.words(r["text"])) for r in cut.collect()} == {d: v[0] - v[1] for d, v in want.items()}


@pytest.mark.parametrize(("size", "percent", "chunk"), [(3, 90, 1_000_000), (5, 80, 100)])
def test_near_duplicates(docs, monkeypatch, size, percent, chunk):
    monkeypatch.setattr(parity_join, "CHUNK", chunk)
    assert by_id(parity_join.near_duplicates(docs, size=size, percent=percent)) == brute.components(corpus(), size, percent)


def test_near_duplicates_among_popular_passages(spark):
    rng = random.Random(4)
    passages = [[f"w{rng.randrange(500)}" for _ in range(30)] for _ in range(8)]
    texts = []
    for i in range(150):
        words = sum(rng.sample(passages, 4), [f"own{i}"])
        texts += [words, words[: -rng.randint(1, 30)]]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    want = brute.components(rows, 5, 80)
    assert 1 < len({c for _, c in want.values()}) < 300
    found = parity_join.near_duplicates(spark.createDataFrame(rows + rows[:5] * 2, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted((i, *want[i]) for i, _ in rows + rows[:5] * 2)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert not line_dedup.line_report(none).collect()
    assert not parity_join.near_duplicates(none).collect()
    assert not decontaminate.contamination_report(none, spark.createDataFrame([], "item_id long, text string")).collect()


def test_license_edits_and_exact_phrases():
    known = tuple(license_notices.Notice.of(*n) for n in license_notices.NOTICES)
    n_words, base, found, score = license_notices.scan("Zoé: Under the MIT License; under the MIT license", known)
    assert (n_words, [at for at, _ in base], score) == (9, [1, 5], 1.0)
    raw = "é Apache Licence, Version 2.0"
    n_words, base, found, score = license_notices.scan(raw, known)
    assert not base and 0.9 < score < 1
    label, start, end, edits = found[0]
    assert (label, raw[start:end], edits) == ("apache-2", "Apache Licence, Version 2", 1)


@pytest.mark.parametrize(
    ("raw", "want"),
    [
        ("under the MIT licenses", [("mit", "under the MIT licenses", 1)]),
        ("under the MIT licence or under the MIT license", [("mit", "under the MIT licence", 1), ("mit", "under the MIT license", 0)]),
        (
            "Redistribution and use in source and binary forms, with or without modifications",
            [("bsd", "Redistribution and use in source and binary forms, with or without modifications", 1)],
        ),
        ("the Mozilla Pubeic License, version", [("mpl-2", "Mozilla Pubeic License, version", 3)]),
        ("plunder the MIT licensees", []),
    ],
)
def test_license_notices_of_whole_words(raw, want):
    found = license_notices.scan(raw, tuple(license_notices.Notice.of(*n) for n in license_notices.NOTICES))[2]
    assert [(label, raw[start:end], edits) for label, start, end, edits in found] == want


def test_license_places_against_every_run_of_words():
    rng = random.Random(11)
    for label, wording, edits in license_notices.NOTICES * 20:
        letters = list(wording)
        for _ in range(rng.randint(0, edits + 1)):
            at = rng.randrange(len(letters))
            letters[at : at + rng.randint(0, 1)] = rng.choice(["", "e", "s", " "])
        text = " ".join(["", *f"or in {''.join(letters)} and".split(), ""]).encode()
        want = brute.close_runs(text, wording.encode(), edits)
        found = license_notices.fuzzy_spans(text, license_notices.Notice.of(label, wording, edits))
        assert set(found) <= set(want) and bool(found) == bool(want)
        assert not want or min(e for *_, e in found) == min(e for *_, e in want)


def test_secrets_and_linked_parts():
    key = "aB3dE6gH9kL2mN5pQ8sT1vW4yZ7bC0eF3hJ6kM9n"  # made up for the test
    strong, linked = secret_parts.scan(f"É password = 'abcdefghijkl' x {key}")
    assert strong == [("assign", 2, 26)] and linked == []
    strong, linked = secret_parts.scan(f"AKIA{'A1' * 8} then {key}")  # made up for the test
    assert [s[0] for s in strong] == ["access"] and [s[0] for s in linked] == ["key"]
    assert secret_parts.scan(f"AKIA{'A1' * 8}{' pad' * 200} {key}")[1] == []
    assert secret_parts.scan("secret: token = abcdefghijklmnop")[0] == []


def test_keys_after_equals_signs_and_beside_endpoints():
    key = "aB3dE6gH9kL2mN5pQ8sT1vW4yZ7bC0eF3hJ6kM9n"  # made up for the test

    def linked(text):
        return [(kind, text[a:b]) for kind, a, b in secret_parts.scan(text)[1]]

    assert linked(f"AWS_ACCESS_KEY_ID=AKIA{'A1' * 8}\nAWS_SECRET_ACCESS_KEY={key}\n") == [("key", key)]  # made up for the test
    assert linked(f"SIGNING_KEY={key}") == []
    assert linked(f"https://api.example.org/v1 {key}") == [("key", key), ("endpoint", "https://api.example.org/v1")]
    for url in (f"https://api.example.org/v1?sig={key}", f"redis://:{key}@cache.example.org/0"):
        assert linked(url) == [("key", key), ("endpoint", url)]
    assert [kind for kind, _ in linked(f"https://example.org/{key} http://example.org")] == ["endpoint", "endpoint"]


def test_addresses_beside_user_names_are_no_credentials():
    text = "username: bobby wrote this, see https://example.org/blog"  # made up for the test
    assert secret_parts.scan(text) == ([], [])
    found = secret_parts.scan(f"AKIA{'A1' * 8} at https://example.org/blog")[1]  # made up for the test
    assert [kind for kind, *_ in found] == ["endpoint"]


def test_places_in_long_texts_of_notices():
    known = tuple(license_notices.Notice.of(*n) for n in license_notices.NOTICES)
    part = "É under the MIT license, under the MIT licence. "
    n_words, base, found, _ = license_notices.scan(part * 500, known)
    assert (n_words, [at for at, _ in base]) == (4500, [9 * i + 1 for i in range(500)])
    once = license_notices.scan(part, known)[2]
    assert found == [(label, a + i * len(part), b + i * len(part), e) for i in range(500) for label, a, b, e in once]


def test_toxicity_learns_cues_and_reads_clauses(spark):
    plain = "la mo ti re sa ku no pe di fa".split()
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(plain, k=20) + (["zarkel" + rng.choice(plain)] if i % 3 == 0 else [])), int(i % 3 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = toxicity.fit(docs, docs.select("doc_id", "toxic"))
    out = docs.join(toxicity.score_toxicity(docs, grammar), "doc_id").where(toxicity.held_out(F.col("doc_id")))
    assert out.where("toxic <> predicted").count() == 0 < out.count()
    known = toxicity.Grammar()
    assert known.read([b"you", b"idiot"])[0] == "insult_at" and known.read([b"not", b"an", b"idiot"])[0] == "insult_denied"
    assert known.read([b"she", b"said", b"idiot"])[0] == "insult_reported" and known.read([b"kill", b"time"]) is None
    assert known.score("")[0] < 0.5


def test_pieces_match_the_library():
    from sentencepiece import SentencePieceProcessor

    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    model, library = sentence_pieces.PieceModel(path), SentencePieceProcessor(model_file=path)
    texts = ["", " ", " a  b\n", "x" * 300, "日本語 🎉", "<s> the"] + [t for _, t in corpus() if t]
    tokens, ends = model.encode(texts)
    for text, a, b in zip(texts, ends, ends[1:]):
        assert tokens[a:b].tolist() == library.encode(text) and model.decode(tokens[a:b]) == text


def test_stored_pieces_become_texts_again(docs, tmp_path):
    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    sentence_pieces.encode_texts(docs, path).write.parquet(f"{tmp_path}/tokens")
    texts = sentence_pieces.decode_texts(docs.sparkSession.read.parquet(f"{tmp_path}/tokens"), path)
    assert by_id(texts) == {i: (t or "",) for i, t in corpus()}
    none = docs.sparkSession.createDataFrame([(1, None)], "doc_id long, token_ids array<int>")
    assert by_id(sentence_pieces.decode_texts(none, path)) == {1: ("",)}


def test_rollup_follows_changes_once(spark, tmp_path):
    rollup = token_rollup.TokenRollup(spark, str(tmp_path), {"v": f"{TOKENIZERS}/byte_bpe_50k.tiktoken"})
    schema = "doc_id long, source string, lang string, text string, deleted boolean"
    rollup.commit("one", spark.createDataFrame([(1, "s", "en", "a b c", False), (2, "s", "en", "a b", False), (3, None, "en", None, None)], schema))
    second = spark.createDataFrame([(1, "s", "en", None, True), (2, "t", "en", "a b c d", False), (9, "s", "en", None, True)], schema)
    rollup.commit("two", second)
    rollup.commit("two", second)
    assert sorted(map(tuple, rollup.totals().collect()), key=str) == [("t", "en", "v", 1, 4), (None, "en", "v", 1, 0)]


def test_batches_of_changes_end_at_the_totals_of_the_table(docs, tmp_path):
    versions = {"v": f"{TOKENIZERS}/byte_bpe_50k.tiktoken"}
    docs = docs.select("doc_id", F.concat(F.lit("s"), F.col("doc_id") % 3).alias("source"), F.lit("en").alias("lang"), "text")
    whole, followed = (token_rollup.TokenRollup(docs.sparkSession, f"{tmp_path}/{name}", versions) for name in ("whole", "followed"))
    whole.commit("all", docs.withColumn("deleted", F.lit(False)))
    batches = queries.change_batches(docs)
    for name, changes in batches:
        followed.commit(name, changes)
    assert len(batches) > len(followed.committed()) == 3
    assert docs.sparkSession.read.parquet(f"{tmp_path}/followed/ledger/changes").where("sign < 0").count() > 0
    assert sorted(map(tuple, followed.totals().collect())) == sorted(map(tuple, whole.totals().collect()))


def test_revisits(spark):
    schema = "record_id long, url string, captured_at string, kind string, status int, headers map<string,string>"
    rows = [
        (1, "http://A.org/x/?b=1&utm_source=q", "2024-01-01 10:00:00", "response", 200, {"ETag": "1", "Content-Type": "h", "Date": "d1"}),
        (2, "https://a.org/x?b=1#top", "2024-01-01 11:00:00", "revisit", 304, {"etag": 'W/1', "Date": "d2", "Content-Length": "0"}),
        (3, "https://a.org/x?b=1", "2024-01-05 11:00:00", "revisit", 304, {"etag": "2"}),
        (4, "https://a.org/y", "2024-01-05 11:00:00", "revisit", 304, None),
        (5, None, None, "revisit", 304, None),
    ]
    out = by_id(revisits.resolve_revisits(spark.createDataFrame(rows, schema).withColumn("captured_at", F.to_timestamp("captured_at"))))
    assert {k: v[1:3] for k, v in out.items()} == {2: (1, "resolved"), 3: (1, "changed"), 4: (None, "orphan"), 5: (None, "orphan")}
    assert out[2][3] == {"etag": "W/1", "content-type": "h", "date": "d2"}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 8)).round(3)
    vectors[100:200] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8)]
    found = permutation_index.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    norms, hits = np.sqrt((vectors * vectors).sum(1)), 0
    for q in range(0, 400, 50):
        scores = (vectors * vectors[q]).sum(1) / norms / norms[q]
        scores[q] = -2
        best = np.lexsort((np.arange(400), -scores.round(12)))[:5]
        hits += len({r["vec_id"] for r in found if r["query_id"] == q} & set(best.tolist()))
    assert len(found) == 40 and hits >= 36


def shuffle_files(spark):
    """Names of the shuffle files that this session keeps on disk."""
    found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {found.apply(i).getName() for i in range(found.size()) if found.apply(i).getName().startswith("shuffle_")}


def test_stored_tables_leave_no_shuffle_files(spark, tmp_path):
    before = shuffle_files(spark)
    counts = spark.range(1000).repartition(5).groupBy((F.col("id") % 7).alias("k")).count()
    table = stored(counts, str(tmp_path / "counts"))
    assert not shuffle_files(spark) - before
    assert table.agg(F.sum("count")).first()[0] == 1000
    assert counts.agg(F.sum("count")).first()[0] == 1000


def test_encoding_splits_a_bounded_part_of_the_texts_at_once():
    taken = []
    batch = pa.RecordBatch.from_pydict({"id": list(range(40)), "text": ["ab " * 20_000] * 40})
    for ids, texts in slices(batch, sentence_pieces.SPLIT):
        taken.append(sum(map(len, texts)))
    assert sum(taken) == 40 * 60_000 and max(taken) < sentence_pieces.SPLIT + 60_000
