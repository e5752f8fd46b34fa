"""Reorder documents so that a language model learns to fill in the middle.

A document is cut into units: runs of ASCII letters, and every other character
alone. Two cuts between units, drawn from a digest of the document's id, part it
into prefix, middle and suffix, which are written behind markers with the
middle last. Some documents stay plain, among them all that hold a marker.

Documents are assembled by secondary sort. Each is emitted as pieces of a bounded
number of units, keyed by document and output position. A shuffle by document
that sorts within partitions brings the pieces of a document together in order,
so digests are fed piece by piece. Put back by segment, the pieces of the output
give the original text again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from loanlens.llm.text import map_texts
from loanlens.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Segments in the order of the original text.
ORIGINAL = {PREFIX.encode(): 0, MIDDLE.encode(): 1, SUFFIX.encode(): 2}
#: Units that a piece holds at most.
PIECE_UNITS = 4096
#: Percent of documents that are reordered, and of those, with the suffix first.
REORDERED, SUFFIX_FIRST = 90, 20

PIECES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("key", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("marker", T.BinaryType()),
        T.StructField("piece", T.BinaryType()),
        T.StructField("n", T.LongType()),
        T.StructField("form", T.StringType()),
        T.StructField("prefix_chars", T.LongType()),
        T.StructField("middle_chars", T.LongType()),
    ]
)
REPORT = [
    T.StructField("doc_id", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("form", T.StringType()),
    T.StructField("prefix_chars", T.LongType()),
    T.StructField("middle_chars", T.LongType()),
    T.StructField("output_sha256", T.StringType()),
    T.StructField("restored_sha256", T.StringType()),
]


def unit_starts(text: str) -> np.ndarray:
    """Code-point offsets of a text's units, and its length at the end."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    lower = points | 32
    letter = (lower >= 97) & (lower <= 122)
    first = ~letter
    first[:1] = True
    first[1:] |= ~letter[:-1]
    return np.append(np.flatnonzero(first), len(points))


def draws(doc_id: int, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def segments(text: str, starts: np.ndarray, doc_id: int, seed: int) -> tuple[str, list[tuple[str, int, int]]]:
    """The form of a document, and its segments in output order as (marker, first unit, last unit)."""
    n = len(starts) - 1
    one, two, reorder, order = draws(doc_id, seed)
    if not text or reorder % 100 >= REORDERED or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", [("", 0, n)]
    a, b = sorted((one % (n + 1), two % (n + 1)))
    prefix, middle, suffix = (PREFIX, 0, a), (MIDDLE, a, b), (SUFFIX, b, n)
    return ("spm", [suffix, prefix, middle]) if order % 100 < SUFFIX_FIRST else ("psm", [prefix, suffix, middle])


def pieces(docs: DataFrame, seed: int) -> DataFrame:
    """Every document in pieces of bounded size, with their output positions.

    ``key`` tells rows apart that repeat an id with another text.
    """

    def work(ids: list, texts: list[str]) -> dict[str, list]:
        out: dict[str, list] = {f.name: [] for f in PIECES}
        for doc_id, text in zip(ids, texts):
            starts = unit_starts(text)
            form, parts = segments(text, starts, doc_id, seed)
            chars = {marker: int(starts[b] - starts[a]) for marker, a, b in parts}
            key = int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)
            shared = (len(starts) - 1, form, chars.get(PREFIX), chars.get(MIDDLE))
            position = 0
            for marker, a, b in parts:
                for at in range(a, max(b, a + 1), PIECE_UNITS):
                    piece = text[starts[at] : starts[min(at + PIECE_UNITS, b)]].encode("utf-8", "replace")
                    for name, value in zip(out, (doc_id, key, position, marker.encode() if at == a else b"", piece, *shared)):
                        out[name].append(value)
                    position += 1
        return out

    return map_texts(docs, PIECES, lambda: work)


def assembled(rows: Iterator[tuple], with_text: bool) -> Iterator[tuple]:
    """One result for each document, from its pieces in output order.

    Equal rows of the input send every piece as often as they repeat, and get as
    many results.
    """
    for (doc_id, _), own in groupby(rows, itemgetter(0, 1)):
        output, parts, text, copies, last = hashlib.sha256(), [], [], 0, -1
        segment = 0
        for _, _, position, marker, piece, *shared in own:
            copies += position == 0
            if position == last:
                continue
            last = position
            segment = ORIGINAL.get(marker, segment)
            output.update(marker)
            output.update(piece)
            parts.append((segment, position, piece))
            if with_text:
                text += [marker, piece]
        restored = hashlib.sha256()
        for _, _, piece in sorted(parts, key=itemgetter(0, 1)):
            restored.update(piece)
        found = (doc_id, *shared, output.hexdigest(), restored.hexdigest())
        for _ in range(copies):
            yield (*found, b"".join(text).decode()) if with_text else found


def fill_in_middle(docs: DataFrame, seed: int = 1, with_text: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document reordered, with digests of the output and of the text put back from it.

    Returns ``doc_id``, ``n`` (units), ``form`` (plain, psm or spm),
    ``prefix_chars`` and ``middle_chars`` (null if plain), ``output_sha256``,
    ``restored_sha256`` and, with ``with_text``, the ``output`` itself. Null texts
    count as empty ones, which stay plain. Rows without an id are left out. Repeated
    rows give one result each, and other columns play no part.
    """
    schema = T.StructType(REPORT + [T.StructField("output", T.StringType())] * with_text)
    arrow = to_arrow_schema(schema)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        done: list[tuple] = []
        size = 0
        for found in assembled(rows, with_text):
            done.append(found)
            size += len(found[-1])
            if len(done) == 5000 or size > 16_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), arrow)], schema=arrow)
                done, size = [], 0
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), arrow)], schema=arrow)

    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where(F.col("doc_id").isNotNull())
    return pieces(own, seed).repartition("doc_id").sortWithinPartitions("doc_id", "key", "position").mapInArrow(assemble, schema)


def restored_text(output: str, form: str) -> str:
    """The original text of one output, from its form and markers."""
    if form == "plain":
        return output
    head, middle = output.split(MIDDLE)
    if form == "psm":
        prefix, suffix = head.removeprefix(PREFIX).split(SUFFIX)
    else:
        suffix, prefix = head.removeprefix(SUFFIX).split(PREFIX)
    return prefix + middle + suffix


def restored_texts(outputs: pd.Series, forms: pd.Series) -> pd.Series:
    return outputs.combine(forms, restored_text)


def restore(stored: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of stored outputs (``doc_id``, ``form``, ``output``)."""
    ship_package(stored.sparkSession)
    return stored.select("doc_id", F.pandas_udf(restored_texts, T.StringType())("output", "form").alias("text"))
