"""Fuzzy scan for short licence notices.

A notice is often copied with a typo, a dropped word or another version mark.
The scan allows each notice a number of edits and still reads every text only
once per seed: a notice split into one more piece than the allowed edits keeps
at least one piece unchanged (the pigeonhole principle), so exact search for
the pieces finds every place worth a look. There the edit distance between the
notice and each run of whole words is computed with one bit per character of
the notice (Myers' method), which misses no place and gives the exact edits.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from loanlens.llm.text import WORD_BYTES, map_texts

#: Word sequences that name a licence beyond doubt, and its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Notices found with edits: label, wording, edits allowed.
NOTICES = (
    ("mit", "under the mit license", 2),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    ("apache-2", "apache license version 2", 2),
    ("cc-by-nc", "creative commons attribution noncommercial", 4),
    ("cc-by", "creative commons attribution 4 0 international", 4),
    ("cc-by-sa", "creative commons attribution sharealike", 4),
    ("gpl", "gnu general public license", 3),
    ("lgpl", "gnu lesser general public license", 3),
    ("bsd", "redistribution and use in source and binary forms with or without modification", 6),
    ("mpl-2", "mozilla public license version 2", 3),
    ("proprietary", "all rights reserved", 1),
)

SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("n_words", T.LongType()),
        T.StructField("n_base", T.LongType()),
        T.StructField("first_word", T.LongType()),
        T.StructField("last_word", T.LongType()),
        T.StructField("base_labels", T.StringType()),
        T.StructField("labels", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField(
            "notices",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("label", T.StringType()),
                        T.StructField("start", T.IntegerType()),
                        T.StructField("end", T.IntegerType()),
                        T.StructField("edits", T.IntegerType()),
                    ]
                )
            ),
        ),
    ]
)


@dataclass(frozen=True)
class Notice:
    """A notice with its seeds (piece and offset) and, for every byte, a mask of its places."""

    label: str
    wording: bytes
    edits: int
    seeds: tuple[tuple[bytes, int], ...]
    masks: tuple[int, ...]

    @classmethod
    def of(cls, label: str, wording: str, edits: int) -> Notice:
        text, n = wording.encode(), edits + 1
        cuts = [len(text) * i // n for i in range(n + 1)]
        seeds = tuple((text[a:b], a) for a, b in zip(cuts, cuts[1:]))
        masks = tuple(sum(1 << i for i, own in enumerate(text) if own == byte) for byte in range(256))
        return cls(label, text, edits, seeds, masks)

    def ends(self, text: bytes, start: int) -> Iterator[tuple[int, int]]:
        """Word ends up to which ``text`` from ``start`` is the notice within its edits, and the edits.

        ``plus`` and ``minus`` mark where the column of distances rises and falls
        by one along the notice; ``distance`` is its last value.
        """
        width = len(self.wording)
        full, last = (1 << width) - 1, 1 << (width - 1)
        plus, minus, distance = full, 0, width
        for at in range(start, min(len(text), start + width + self.edits + 1)):
            if text[at] == 32 and distance <= self.edits:
                yield at, distance
            same = self.masks[text[at]] | minus
            level = (((same & plus) + plus) ^ plus) | same
            rise, fall = minus | ~(plus | level), plus & level
            distance += bool(rise & last) - bool(fall & last)
            rise, fall = rise << 1 | 1, fall << 1
            plus, minus = (fall | ~(level | rise)) & full, level & rise & full


def fuzzy_spans(text: bytes, notice: Notice) -> list[tuple[int, int, int]]:
    """Start, end and edits of the notice's places in ``text``, without overlap.

    A place starts and ends with a whole word. Of places that overlap, the one
    with the fewest edits counts. Every word start near a seed is tried once.
    """
    starts = set()
    for seed, offset in notice.seeds:
        at = text.find(seed)
        while at >= 0:
            low, high = max(0, at - offset - notice.edits - 1), max(0, at - offset + notice.edits)
            blank = text.find(b" ", low, high)
            while blank >= 0:
                starts.add(blank + 1)
                blank = text.find(b" ", blank + 1, high)
            at = text.find(seed, at + 1)
    places = [(edits, start, end) for start in starts for end, edits in notice.ends(text, start)]
    found: list[tuple[int, int, int]] = []
    for edits, start, end in sorted(places):
        at = bisect_left(found, (start,))
        if (at == 0 or found[at - 1][1] <= start) and (at == len(found) or end <= found[at][0]):
            found.insert(at, (start, end, edits))
    return found


def scan(raw: str, notices: tuple[Notice, ...]) -> tuple[int, list[tuple[int, str]], list[tuple[str, int, int, int]], float]:
    """Word count, exact places, notices with their spans in ``raw``, and a score.

    The score is 1 for an exact phrase, else the best notice's share of
    unchanged characters, and 0 when there is none.
    """
    folded = raw.encode("utf-8", "replace").translate(WORD_BYTES)
    words = folded.split()
    text = b" " + b" ".join(words) + b" "
    base = []
    for phrase, label in PHRASES.items():
        key = b" " + phrase.encode() + b" "
        at, last, word = text.find(key), 0, 0
        while at >= 0:
            word += text.count(b" ", last, at)
            base.append((word, label))
            at, last = text.find(key, at + 1), at
    places = [(n, span) for n in notices for span in fuzzy_spans(text, n)]
    if not places:
        return len(words), base, [], float(bool(base))
    bounds = [m.span() for m in re.finditer(rb"\S+", folded)]
    encoded = raw.encode("utf-8", "replace")
    # Counted once for all places: blanks of the folded text, and code points before each byte.
    blanks = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    points = np.concatenate([[0], np.cumsum(np.frombuffer(encoded, np.uint8) & 0xC0 != 0x80)])
    found, score = [], float(bool(base))
    for n, (s, e, edits) in places:
        first, last = np.searchsorted(blanks, [s, e]) - 1
        found.append((n.label, int(points[bounds[first][0]]), int(points[bounds[last][1]]), edits))
        score = max(score, 1 - edits / len(n.wording))
    return len(words), base, sorted(found, key=lambda f: f[1:]), score


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: tuple = NOTICES) -> DataFrame:
    """Licence phrases and notices of every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    exact phrases; ``labels`` also has those of the notices found with edits,
    whose spans in the text and edit counts are in ``notices``. One row per
    input row, repeated rows included. A null or empty text has no words, no
    labels (empty strings) and score 0.
    """

    def start():
        known = tuple(Notice.of(*n) for n in notices)

        def work(ids: list, texts: list[str]) -> dict[str, list]:
            out: dict[str, list] = {name: [] for name in SCHEMA.names}
            out["doc_id"] = ids
            for text in texts:
                n_words, base, found, score = scan(text, known)
                own = {label for _, label in base}
                out["n_words"].append(n_words)
                out["n_base"].append(len(base))
                out["first_word"].append(min((at for at, _ in base), default=None))
                out["last_word"].append(max((at for at, _ in base), default=None))
                out["base_labels"].append(",".join(sorted(own)))
                out["labels"].append(",".join(sorted(own | {f[0] for f in found})))
                out["score"].append(score)
                out["notices"].append([dict(zip(("label", "start", "end", "edits"), f)) for f in found])
            return out

        return work

    return map_texts(docs, SCHEMA, start, id_col, text_col)
