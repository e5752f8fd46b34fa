"""Toxicity scores from a weighted finite-state grammar of clauses.

A single rude word says little: it may be denied ("not stupid"), reported
("he called her stupid") or aimed at someone ("you are stupid"). The grammar
reads a clause word by word through five small transducers, composed into one
automaton (``clause_grammar``): insults and threats carry weight, and targets,
negation and reported speech change the class of clause that comes out. Clauses are scored,
not words, and a document's score is the chance that at least one of its
matched clauses is toxic.

Weights are learned from labelled documents: which words and word beginnings
mark toxic texts, and how far each class of clause can be trusted. Word
beginnings let a cue hold for inflected and compounded forms.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.llm.clause_grammar import INSULT, NEGATION, OFFENCE, REPORT, TARGET, THREAT, best_reading
from loanlens.llm.text import map_texts, slices, stored, words_of, work_folder
from loanlens.session import ship_package

#: Most labelled documents of each class that a fit reads.
SAMPLE_PER_CLASS = 8000
#: Most cues that a fit weighs. Each toxic text of the sample then keeps one at most.
MAX_CUES = 20_000
#: Lengths of word beginnings that can be cues.
STEMS = range(3, 9)
#: Least chance of a toxic text behind a cue.
LEAST_PRECISION = 0.9

#: Insults known before any label is seen.
INSULTS = frozenset("idiot moron imbecile stupid loser scum trash worthless pathetic disgusting clown dummkopf arschloch connard imbécile idiota estúpido".encode().split())
THREATS = frozenset("kill murder shoot stab strangle umbringen ermorden assassiner égorger matar asesinar".encode().split())
TARGETS = frozenset("you your yours they them she he him her people dich dir du ihr euch toi vous eux tú ustedes ellos ellas".encode().split())
NEGATIONS = frozenset("not never no cannot nobody nicht kein keine niemals pas jamais aucun nunca jamás tampoco".encode().split())
REPORTS = frozenset("said says called calls wrote quoted alleged sagte schrieb nannte dit écrit appelé dijo escribió llamó".encode().split())
#: The marks of these words.
KNOWN: dict[bytes, int] = {}
for _mark, _words in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)):
    for _word in _words:
        KNOWN[_word] = KNOWN.get(_word, 0) | _mark
#: The end of "isn't" or "don\u2019t", which would otherwise fall apart into other words.
CONTRACTED = re.compile("n['\u2019]t\\b", re.IGNORECASE)
CLAUSE = re.compile(r"[.,;:!?\n()\"]+")

#: Trust in a clause of each class before any label is seen: toxic and clean texts.
PRIOR = {"insult": (1, 1), "insult_at": (4, 1), "insult_denied": (1, 2), "insult_reported": (1, 1), "threat_at": (3, 1), "threat_denied": (1, 3), "threat_reported": (1, 2)}

SCHEMA = T.StructType(
    [T.StructField("doc_id", T.LongType()), T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType()), T.StructField("n_clauses", T.IntegerType())]
)


@dataclass
class Grammar:
    """Cue weights, trust per class of clause, and the score of texts without a match."""

    cues: dict[bytes, float] = field(default_factory=lambda: dict.fromkeys((word + b" " for word in INSULTS), LEAST_PRECISION))
    trust: dict[str, float] = field(default_factory=lambda: {k: a / (a + b) for k, (a, b) in PRIOR.items()})
    unmatched: float = 0.05
    seen: dict[bytes, float] = field(default_factory=dict, repr=False)

    def weight(self, word: bytes) -> float:
        """Weight of the strongest cue that ``word`` is or begins with."""
        found = self.seen.get(word)
        if found is None:
            if len(self.seen) > 500_000:
                self.seen.clear()
            found = self.seen[word] = max((self.cues.get(cue, 0.0) for cue in cues_of(word)), default=0.0)
        return found

    def clauses(self, text: str) -> Iterator[tuple[str, float]]:
        """Class and weight of every clause that the grammar matches."""
        words = set(words_of(text))
        if not any(map(self.weight, words)) and THREATS.isdisjoint(words):
            return
        for clause in CLAUSE.split(text):
            if match := self.read(words_of(CONTRACTED.sub(" not", clause))):
                yield match

    def read(self, clause: list[bytes]) -> tuple[str, float] | None:
        """Class and weight of the clause's likeliest reading, if it holds an offence."""
        words = []
        for word in clause:
            weight = self.weight(word)
            marks = KNOWN.get(word, 0) | (INSULT if weight else 0)
            # A threat that is no cue, too, counts in full.
            words.append((marks, weight or 1.0))
        return best_reading(words, self.trust) if any(marks & OFFENCE for marks, _ in words) else None

    def score(self, text: str) -> tuple[float, int]:
        """Chance that a clause of ``text`` is toxic, and the number of matched clauses."""
        clean, n = 1.0, 0
        for kind, weight in self.clauses(text):
            clean *= 1 - weight * self.trust[kind]
            n += 1
        return (1 - clean if n else self.unmatched), n


def cues_of(word: bytes) -> set[bytes]:
    """What a word offers as cues: itself, marked by a blank, and its beginnings."""
    letters = word.decode("utf-8", "ignore")
    return {word + b" "} | {letters[:n].encode() for n in STEMS if n <= len(letters)}


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no fit may read."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def training_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Text and label of at most ``per_class`` labelled documents of either class.

    Documents are taken in the order of a hash of their id. The ids are few by
    construction (twice ``per_class``), so they go to the text, not the text to them.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    ids = None
    for toxic in (0, 1):
        part = known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        ids = part if ids is None else ids.unionByName(part)
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))


def counted(sample: DataFrame, features) -> DataFrame:
    """Toxic and clean documents in which each feature occurs.

    Each task adds up its own documents first, so what is shuffled grows with
    the features and not with the text.
    """
    ship_package(sample.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for toxic, texts in slices(batch):
                for y, text in zip(toxic, texts):
                    found[y].update(features(text))
        names = list(found[0].keys() | found[1].keys())
        for at in range(0, len(names), 100_000):
            part = names[at : at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.binary()), *(pa.array([found[y][n] for n in part], pa.int64()) for y in (1, 0))], ["feature", "toxic", "clean"])

    rows = sample.select("toxic", "text").mapInArrow(run, "feature binary, toxic long, clean long")
    return rows.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS, max_cues: int = MAX_CUES) -> Grammar:
    """Learn a grammar from labelled documents outside the held-out fifth.

    A cue must mark toxic texts beyond chance: its likelihood ratio has to
    outweigh the number of features tried. It must also be the best cue of some
    toxic texts, or else it only stands beside the real ones, as in copies of a
    toxic text. Without labels of both classes the grammar keeps its own insults.
    """
    spark = docs.sparkSession
    sample = stored(training_sample(docs, labels, per_class), work_folder(spark, "toxicity"))
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    totals = {int(r["toxic"]): r["n"] for r in labels.where(~held_out(F.col("doc_id"))).where(F.col("toxic").isin(0, 1)).groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return Grammar()
    odds = totals[1] / totals[0]
    counts = counted(sample, lambda text: {b"\x00"}.union(*map(cues_of, set(words_of(text)))))
    counts = stored(counts.where(F.col("toxic") + F.col("clean") > 2), work_folder(spark, "toxicity"))
    toxic, clean = F.col("toxic"), F.col("clean")
    seen, share = toxic + clean, n_toxic / (n_toxic + n_clean)
    log_ratio = toxic * F.log(toxic / (seen * share)) + F.when(clean > 0, clean * F.log(clean / (seen * (1 - share)))).otherwise(0.0)
    rate = odds * (toxic / n_toxic) / ((clean + 0.5) / n_clean)
    marks = (
        counts.where((toxic > 0) & (log_ratio > math.log(counts.count() + 1) + 3) & (rate / (1 + rate) >= LEAST_PRECISION))
        .select("feature", (rate / (1 + rate)).alias("weight"), log_ratio.alias("evidence"))
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_cues)
    )
    found = {bytes(r["feature"]): (r["weight"], r["evidence"]) for r in marks.collect()}

    def best(text: str) -> set[bytes]:
        own = found.keys() & set().union(*map(cues_of, set(words_of(text))))
        return {max(own, key=lambda cue: (found[cue][1], len(cue.strip()), cue))} if own else set()

    kept = [bytes(r["feature"]) for r in counted(sample.where(toxic == 1), best).where(toxic > 2).collect()]
    grammar = Grammar()
    grammar.cues.update((cue, found[cue][0]) for cue in kept)
    classes = {bytes(r["feature"]).decode(): r for r in counted(sample, lambda text: {kind.encode() for kind, _ in grammar.clauses(text)} or {b"-"}).collect()}
    for kind, (a, b) in PRIOR.items():
        if r := classes.get(kind):
            a, b = a + r["toxic"], b + r["clean"] * (n_toxic / n_clean) / odds
        grammar.trust[kind] = a / (a + b)
    if r := classes.get("-"):
        grammar.unmatched = min(0.45, (r["toxic"] + 0.5) / n_toxic * odds / ((r["clean"] + 1) / n_clean + (r["toxic"] + 0.5) / n_toxic * odds))
    grammar.seen.clear()
    return grammar


def score_toxicity(docs: DataFrame, grammar: Grammar, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Toxicity score of every document; ``predicted`` is 1 from a score of 0.5.

    One row per input row, repeated rows included. A null or empty text matches
    no clause and gets the score of unmatched texts, which is below 0.5.
    """

    def start():
        def work(ids: list, texts: list[str]) -> dict[str, list]:
            scores = [grammar.score(text) for text in texts]
            return {"doc_id": ids, "score": [s for s, _ in scores], "predicted": [int(s >= 0.5) for s, _ in scores], "n_clauses": [n for _, n in scores]}

        return work

    return map_texts(docs, SCHEMA, start, id_col, text_col)


def drop_toxic(docs: DataFrame, grammar: Grammar, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents predicted toxic; all columns stay, nothing is shuffled."""
    ship_package(docs.sparkSession)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([grammar.score(text.as_py() or "")[0] < 0.5 for text in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
