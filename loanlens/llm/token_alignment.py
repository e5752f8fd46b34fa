"""Which tokens of one tokenizer stand for which tokens of another.

A byte-level tokenizer (A) and a SentencePiece model (B) cut the same text. Where
tokens of both end at the same byte, the text falls into groups; within a group,
every A token is linked with the B tokens that overlap it. Counts of linked ids
over the whole corpus tell how an embedding table can be carried over from one
vocabulary to the other.

Texts are tokenized once. Their links are stored beside them as pairs of ids; the
corpus-wide counts are summed from those and then looked up for each of them.

Neither tokenizer joins a space or line feed to what stands before it, so texts are
aligned in short runs. A task aligns each distinct run once and looks it up after that.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from loanlens.llm.text import as_array, slices, stored, work_folder
from loanlens.llm.token_rollup import PATTERN
from loanlens.session import ship_package

SPACE = "▁"
#: Runs of text that a task remembers before it starts anew.
REMEMBERED = 400_000
#: Pairs of ids, with their counts, that are sent to every task at once.
PAIRS_SENT = 2_000_000
#: Links of aligned texts that one Python step works on at a time.
LINKS_READ = 1_000_000
#: Characters of text that are aligned at a time, and bytes of aligned texts that are written at a time.
CHARS_READ, BYTES_WRITTEN = 1_000_000, 16 << 20
#: Places where a text may be cut: before a space or line feed that follows no white space.
CUT = re.compile(r"(?<=\S)(?=[ \n])")
UNEVEN = re.compile(r"\s[ \n]|\0")

LINKS = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType()), T.StructField("n", T.LongType())])
REPORT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
ALIGNED = T.StructType(
    [T.StructField(name, T.LongType()) for name in REPORT[:-1]]
    + [T.StructField("groups_sha256", T.StringType())]
    + [T.StructField("links", T.BinaryType())]
)


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves, and the other bytes, in
    order, for the characters from U+0100 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def quick_encoder(tokenizer, entries: list[bytes]) -> Callable[[str], list[int]] | None:
    """A faster encoder with the same ids, if the vocabulary's ids follow the order of its merges."""
    import tiktoken

    special = {i for i, _ in tokenizer.get_added_tokens_decoder().items()}
    merges = json.loads(tokenizer.to_str())["model"]["merges"]
    joined = ["".join(m if isinstance(m, list) else m.split(" ")) for m in merges]
    if [tokenizer.id_to_token(256 + i) for i in range(len(joined))] != joined:
        return None
    ranks = {own: i for i, own in enumerate(entries) if i not in special}
    return tiktoken.Encoding("quick", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All lists in a row, and where each begins and ends."""
    ends = np.concatenate([[0], np.cumsum(list(map(len, lists)))]).astype(np.int64)
    return np.fromiter(chain.from_iterable(lists), np.int64, ends[-1]), ends


class Aligner:
    """Aligned runs of text, numbered as they turn up."""

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_path)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_path)
        letters = byte_letters()
        with open(byte_path, encoding="utf-8") as file:
            entries = json.load(file)["model"]["vocab"]
        self.a_bytes = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            self.a_bytes[i] = bytes(map(letters.get, entry)) if letters.keys() >= set(entry) else entry.encode()
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, own))) for own in (self.a_bytes, self.b_bytes))
        #: Every id as it is written within a group and at its end.
        self.written = [f"{i}{c}" for i in range(len(self.a_bytes)) for c in ",|"] + [f"{i}{c}" for i in range(len(self.b_bytes)) for c in ",;"]
        #: False if a piece holds a space or line feed behind something else; texts are then aligned whole.
        self.cuts = not any(re.search(r"[^ ] |[^\n]\n", own.decode("utf-8", "replace")) for own in self.b_bytes)
        self.quick = quick_encoder(self.a, self.a_bytes)
        self.lead = len(self.b.encode("x"))
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.empty((0, 5), np.int64)
        self.links = np.empty(0, np.int64)

    def runs(self, text: str) -> list[str]:
        """A text, with a space in front, in runs that both tokenizers treat alone."""
        text = " " + text
        if not self.cuts:
            return [text]
        if UNEVEN.search(text):
            return CUT.split(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")[1:]

    def encode(self, runs: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of A and B for every run.

        Letters up to U+024F are the same to all regex engines; such runs take
        the quicker of two encoders that share A's vocabulary.
        """
        ours = [self.quick(run) if self.quick and max(run) < "\u0250" else None for run in runs]
        late = [i for i, ids in enumerate(ours) if ids is None]
        for i, found in zip(late, self.a.encode_batch_fast([runs[i] for i in late], add_special_tokens=False)):
            ours[i] = found.ids
        return ours, [ids[self.lead :] for ids in self.b.encode(["x" + run for run in runs], num_threads=1)]

    def learn(self, fresh: list[str]) -> None:
        """Align runs that are not known yet, all at once."""
        ours, theirs = self.encode(fresh)
        raw = [run.encode("utf-8", "replace") for run in fresh]
        good = [b"".join(map(self.a_bytes.__getitem__, a)) == r == b"".join(map(self.b_bytes.__getitem__, b)) for a, b, r in zip(ours, theirs, raw)]
        ours, theirs = ([ids if g else [] for g, ids in zip(good, side)] for side in (ours, theirs))
        self.numbers.update(zip(fresh, range(len(self.numbers), len(self.numbers) + len(fresh))))

        (a, a_runs), (b, b_runs) = flat(ours), flat(theirs)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        a_held, b_held = np.bincount(a_group, minlength=len(common)), np.bincount(b_group, minlength=len(common))

        first = np.searchsorted(b_ends, a_ends - self.a_sizes[a], "right")
        width = np.searchsorted(b_ends, a_ends) + 1 - first
        total = np.concatenate([[0], np.cumsum(width)])
        partner = np.repeat(first - total[:-1], width) + np.arange(total[-1])
        links = np.repeat(a, width) << 32 | b[partner]

        before_a, before_b = np.concatenate([[0], np.cumsum(b_held)]), np.cumsum(a_held)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_a[a_group]] = 2 * a + np.isin(a_ends, common, assume_unique=True)
        order[np.arange(len(b)) + before_b[b_group]] = 2 * len(self.a_bytes) + 2 * b + np.isin(b_ends, common, assume_unique=True)
        written = list(map(self.written.__getitem__, order.tolist()))
        stops = (a_runs + b_runs).tolist()
        self.groups += ["".join(written[x:y])[:-1] for x, y in zip(stops, stops[1:])]

        n_groups = np.diff(np.searchsorted(common, np.concatenate([[0], a_ends])[a_runs], "right"))
        sizes = np.stack([np.diff(a_runs), np.diff(b_runs), n_groups, np.diff(total[a_runs]), ~np.array(good, bool)], axis=1)
        self.sizes = np.concatenate([self.sizes, sizes])
        self.links = np.concatenate([self.links, links])

    def links_of(self, found: np.ndarray) -> np.ndarray:
        """Links of all numbered runs in a row, as A id and B id in one number."""
        width = self.sizes[found, 3]
        before = np.cumsum(self.sizes[:, 3]) - self.sizes[:, 3]
        return self.links[np.repeat(before[found] - np.cumsum(width) + width, width) + np.arange(width.sum())]

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of all texts' runs in a row, where each text's begin and end, and which texts count.

        Texts without characters, and those whose tokens don't spell them, don't.
        """
        split = [self.runs(text) if text else [] for text in texts]
        if fresh := list(set().union(*split) - self.numbers.keys()):
            self.learn(fresh)
        ends = np.concatenate([[0], np.cumsum([len(s) for s in split])]).astype(np.int64)
        found = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), np.int64, ends[-1])
        return found, ends, (np.diff(ends) > 0) & (sums(self.sizes[found, 4], ends) == 0)


def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of each slice of ``values`` between neighbouring ``ends``."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends])


@lru_cache(maxsize=1)
def kept_aligner(byte_path: str, piece_path: str) -> Aligner:
    """One aligner for all tasks of a Python worker, so that runs stay known."""
    return Aligner(byte_path, piece_path)


def aligner_files(spark: SparkSession, byte_path: str, piece_path: str) -> Callable[[], Aligner]:
    """Send both tokenizer files to all executors; returns what loads them there."""
    names = []
    for path in (byte_path, piece_path):
        spark.sparkContext.addFile(path)
        names.append(path.rstrip("/").rpartition("/")[2])
    return lambda: kept_aligner(*map(SparkFiles.get, names))


def aligned_texts(texts: DataFrame, load: Callable[[], Aligner]) -> DataFrame:
    """Sizes and groups of every text's alignment, with its links as bytes of 64-bit numbers."""
    arrow = to_arrow_schema(ALIGNED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load()
        for batch in batches:
            for ids, own in slices(batch, CHARS_READ):
                if len(aligner.numbers) > REMEMBERED:
                    aligner.clear()
                found, ends, counted = aligner.read(own)
                sizes = [sums(aligner.sizes[found, k], ends) * counted for k in range(4)]
                numbers = found.tolist()
                written = [";".join(map(aligner.groups.__getitem__, numbers[a:b])) if c else "" for a, b, c in zip(ends, ends[1:], counted)]
                digests = [hashlib.sha256(w.encode()).hexdigest() if w else "" for w in written]
                linked = aligner.links_of(found[np.repeat(counted, np.diff(ends))])
                stops = np.concatenate([[0], np.cumsum(sizes[3])]).tolist()
                links = [linked[x:y].tobytes() for x, y in zip(stops, stops[1:])]
                nothing = np.zeros(len(ids), np.int64)
                out = [ids, *sizes, nothing, nothing, digests, links]
                yield pa.RecordBatch.from_arrays([as_array(values, field.type) for values, field in zip(out, arrow)], schema=arrow)

    return texts.select("doc_id", "text").mapInArrow(run, ALIGNED)


def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of aligned texts, cut so that each holds about ``LINKS_READ`` links.

    The aligner that this worker may have kept is of no more use and makes room.
    """
    kept_aligner.cache_clear()
    for batch in batches:
        upto = np.cumsum(pc.binary_length(batch.column("links")).to_numpy().astype(np.int64)) // 8
        cuts = (np.flatnonzero(np.diff(upto // LINKS_READ)) + 1).tolist()
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            yield batch.slice(start, end - start)


def linked_pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All links of a batch of aligned texts in a row, and where each text's begin and end."""
    column = batch.column("links")
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(column).to_numpy().astype(np.int64))]) // 8
    return np.frombuffer(b"".join(column.to_pylist()), np.int64), ends


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often ids ``a`` and ``b`` are linked in all texts, as ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            pairs, n = np.unique(linked_pairs(batch)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array((pairs >> 32).astype(np.int32)), pa.array(pairs.astype(np.int32)), pa.array(n)], ["a", "b", "n"])

    return aligned.select("links").mapInArrow(run, LINKS).groupBy("a", "b").agg(F.sum("n").alias("n"))


def with_counts(aligned: DataFrame, links: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the corpus counts of some links to every text's sums; returns the columns ``names``."""
    sent = links.select((F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")).alias("pair"), "n", "best").toArrow().sort_by("pair")
    pairs, times, best = (sent[name].to_numpy() for name in ("pair", "n", "best"))
    shared = aligned.sparkSession.sparkContext.broadcast((np.append(pairs, -1), np.append(times, 0), np.append(best, False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times, best = shared.value
        for batch in bounded(batches):
            linked, ends = linked_pairs(batch)
            place = np.searchsorted(pairs[:-1], linked)
            held = pairs[place] == linked
            for name, values in (("n_best", held & best[place]), ("count_sum", held * times[place])):
                at = batch.schema.get_field_index(name)
                total = batch.column(at).to_numpy() + sums(values, ends)
                batch = batch.set_column(at, batch.schema.field(at), pa.array(total))
            yield batch.select(names)

    return aligned.mapInArrow(run, T.StructType([ALIGNED[name] for name in names]))


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Alignment of every text, and the corpus-wide links behind it.

    The first table has, per row of ``docs``, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``n_best`` (links whose ids are linked more often than the B id is
    with any other A id, ties included), ``count_sum`` (corpus counts summed over the links)
    and ``groups_sha256``, a digest of the groups. The second has ``a``, ``b``,
    their count ``n`` and whether it is the ``best`` of ``b``.

    Null and empty texts have no tokens, nor have texts that use SentencePiece's
    mark for spaces (U+2581) and so can't be spelled by its pieces. Repeated rows all
    count. Other columns play no part.
    """
    spark = docs.sparkSession
    ship_package(spark)
    load = aligner_files(spark, byte_path, piece_path)
    folder = work_folder(spark, "token-alignment")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    aligned = stored(aligned_texts(texts, load), f"{folder}/aligned", BYTES_WRITTEN)
    counts = stored(link_counts(aligned), f"{folder}/counts")
    highest = counts.groupBy("b").agg(F.max("n").alias("most"))
    links = stored(counts.join(F.broadcast(highest), "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best")), f"{folder}/links")
    parts = max(1, -(-links.count() // PAIRS_SENT))
    for k in range(parts - 1):
        aligned = stored(with_counts(aligned, links.where(F.pmod(F.xxhash64("a", "b"), F.lit(parts)) == k), ALIGNED.names), f"{folder}/aligned-{k}", BYTES_WRITTEN)
    return with_counts(aligned, links.where(F.pmod(F.xxhash64("a", "b"), F.lit(parts)) == parts - 1), REPORT), links
