"""SentencePiece encoding and decoding over a suffix array.

Encoding a batch of texts one merge at a time repeats the same search for every
word. Here the distinct words of a batch are concatenated and indexed by a
suffix array; each piece of the vocabulary is found by binary search, which
gives all its occurrences as one range. Sorted by position, the occurrences are
the edges over which words are relaxed, from single characters towards the
model's own segmentation: in each round every word takes its best-scored merge
of two neighbours. The ids equal those of the SentencePiece library for
byte-pair models with byte fallback and no text normalisation.
"""

from __future__ import annotations

import re
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from loanlens.llm.text import map_texts

SPACE = "▁"
#: A word with the spaces before it; no piece reaches from one into the next.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Longer words are relaxed on their own, so one of them can't hold up a batch.
LONG = 64
#: Words that a task remembers, characters indexed at once, and characters of text split at once.
#: An index takes some 150 bytes a character and split words some 20, in every task that runs.
REMEMBERED, INDEXED, SPLIT = 500_000, 250_000, 1_000_000

ENCODED = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("n_tokens", T.IntegerType()),
        T.StructField("token_ids", T.ArrayType(T.IntegerType())),
        T.StructField("restored", T.BooleanType()),
    ]
)
DECODED = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())])


class PieceModel:
    """Vocabulary of a SentencePiece model, arranged for search."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.bytes = np.zeros(256, np.int32)
        self.output: list[bytes] = []
        words: list[tuple[str, int]] = []
        self.scores = np.array([model.get_score(i) for i in range(size)])
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.output.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.output.append(b"")
            else:
                words.append((piece, i))
                self.output.append(piece.replace(SPACE, " ").encode())
        self.single = {piece: i for piece, i in words if len(piece) == 1}
        self.pieces = [(piece, i) for piece, i in words if len(piece) > 1]
        self.longest = max(len(piece) for piece, _ in words)
        self.alphabet = np.unique(np.frombuffer("".join(p for p, _ in self.pieces).encode("utf-32-le"), np.uint32))
        self.rank = np.empty(size, np.int64)
        self.rank[np.argsort(-self.scores, kind="stable")] = np.arange(size)
        self.keys = self.key_rows(np.frombuffer("".join(p.ljust(self.longest, "\0") for p, _ in self.pieces).encode("utf-32-le"), np.uint32).reshape(-1, self.longest))
        self.ids = np.array([i for _, i in self.pieces])
        self.lengths = np.array([len(p) for p, _ in self.pieces])
        self.numbers: dict[str, int] = {}
        self.tokens, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def letters(self, chars: np.ndarray) -> np.ndarray:
        """Numbers of characters within the vocabulary's alphabet; 0 for the rest."""
        at = np.minimum(np.searchsorted(self.alphabet, chars), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == chars, at + 1, 0).astype(">u2")

    def key_rows(self, chars: np.ndarray) -> np.ndarray:
        """Rows of characters as byte strings that sort like them."""
        return np.ascontiguousarray(self.letters(chars)).view(f"S{2 * chars.shape[1]}").ravel()

    def edges(self, chars: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of every occurrence in the text, by position.

        ``ends`` has the end of the word that each character is in. The suffix
        array orders positions by as many characters as the longest piece has.
        """
        padded = np.concatenate([self.letters(chars), np.zeros(self.longest, ">u2")])
        rows = np.lib.stride_tricks.sliding_window_view(padded, self.longest)[: len(chars)]
        inside = np.arange(self.longest) < (ends - np.arange(len(chars)))[:, None]
        suffixes = np.ascontiguousarray(np.where(inside, rows, 0).astype(">u2")).view(f"S{2 * self.longest}").ravel()
        order = np.argsort(suffixes)
        suffixes = suffixes[order]
        after = np.frombuffer(b"".join(k.ljust(2 * n, b"\0") + b"\xff" * (2 * (self.longest - n)) for k, n in zip(self.keys.tolist(), self.lengths)), suffixes.dtype)
        first, last = np.searchsorted(suffixes, self.keys), np.searchsorted(suffixes, after, "right")
        found = last - first
        at = np.repeat(first - np.concatenate([[0], np.cumsum(found)[:-1]]), found) + np.arange(found.sum())
        start, piece = order[at], np.repeat(self.ids, found)
        end = start + np.repeat(self.lengths, found)
        by_position = np.argsort(start.astype(np.int32))
        return start[by_position], end[by_position], piece[by_position]

    def segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of distinct words in a row, and where each word's ids end."""
        text = "".join(words)
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        owner = np.repeat(np.arange(len(words)), sizes)
        start, end, piece = self.edges(chars, bounds[1:][owner])
        symbol = np.full(len(chars) + 1, -1)
        cut = np.ones(len(chars) + 1, bool)
        long = sizes[owner[start]] > LONG if len(start) else np.zeros(0, bool)
        for word in np.flatnonzero(sizes > LONG):
            lo, hi = np.searchsorted(start, bounds[word : word + 2])
            self.relax_long(start[lo:hi], end[lo:hi], piece[lo:hi], bounds[word], bounds[word + 1], cut, symbol)
        self.relax(start[~long], end[~long], piece[~long], owner, cut, symbol)
        return self.collect(text, bounds, cut, symbol)

    def relax(self, start, end, piece, owner, cut, symbol) -> None:
        """Merge neighbours, the best-scored pair of each word in every round."""
        rank = self.rank[piece]
        while len(start):
            before = np.cumsum(cut) - cut
            parts = before[end] - before[start]
            alive = cut[start] & cut[end] & (parts > 1)
            start, end, piece, rank, parts = start[alive], end[alive], piece[alive], rank[alive], parts[alive]
            ready = np.flatnonzero(parts == 2)
            if not len(ready):
                return
            words = owner[start[ready]]
            heads = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
            order = rank[ready] * len(cut) + start[ready]
            best = ready[order == np.repeat(np.minimum.reduceat(order, heads), np.diff(np.append(heads, len(ready))))]
            places = np.flatnonzero(cut)
            cut[places[before[start[best]] + 1]] = False
            symbol[start[best]] = piece[best]
            busy = np.zeros(owner[-1] + 1, bool)
            busy[words] = True
            stay = busy[owner[start]]
            start, end, piece, rank = start[stay], end[stay], piece[stay], rank[stay]

    def relax_long(self, start, end, piece, first, last, cut, symbol) -> None:
        """The same merges for one long word, in order, from a heap."""
        known = {(a, b): p for a, b, p in zip(start.tolist(), end.tolist(), piece.tolist())}
        after = {i: i + 1 for i in range(first, last)}
        before = {i + 1: i for i in range(first, last)}
        heap: list[tuple[int, int, int, int]] = []

        def offer(a: int | None) -> None:
            mid = after.get(a)
            b = after.get(mid)
            if b is not None and (a, b) in known:
                heappush(heap, (int(self.rank[known[a, b]]), a, mid, b))

        for i in range(first, last):
            offer(i)
        while heap:
            _, a, mid, b = heappop(heap)
            if after.get(a) != mid or after.get(mid) != b:
                continue
            cut[mid], symbol[a], after[a], before[b] = False, known[a, b], b, a
            del after[mid], before[mid]
            offer(a)
            offer(before.get(a))

    def collect(self, text: str, bounds, cut, symbol) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word's symbols; characters without a piece become bytes."""
        places = np.flatnonzero(cut[:-1])
        ids = symbol[places]
        alone = np.flatnonzero(ids < 0)
        counts = np.ones(len(ids), np.int64)
        spelled: dict[int, list[int]] = {}
        for k, at in zip(alone.tolist(), places[alone].tolist()):
            char = text[at]
            if (i := self.single.get(char)) is not None:
                ids[k] = i
            else:
                spelled[k] = self.bytes[list(char.encode("utf-8", "replace"))].tolist()
                counts[k] = len(spelled[k])
        ends = np.concatenate([[0], np.cumsum(counts)])
        out = np.repeat(ids, counts).astype(np.int32)
        for k, own in spelled.items():
            out[ends[k] : ends[k + 1]] = own
        return out, ends[np.searchsorted(places, bounds[1:])]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and where each text's ids begin and end."""
        split = [WORD.findall((SPACE + text).replace(" ", SPACE)) if text else [] for text in texts]
        fresh = list(set().union(*split) - self.numbers.keys())
        kept = len(self.numbers)
        self.numbers.update(zip(fresh, range(kept, kept + len(fresh))))
        tokens, ends = [self.tokens], [self.ends]
        at = 0
        while at < len(fresh):
            size, end = 0, at
            while end < len(fresh) and size < INDEXED:
                size += len(fresh[end])
                end += 1
            own, stops = self.segment(fresh[at:end])
            tokens.append(own)
            ends.append(stops + ends[-1][-1])
            at = end
        pool, stops = np.concatenate(tokens), np.concatenate(ends)
        words = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), np.int64)
        sizes = stops[words + 1] - stops[words]
        total = np.concatenate([[0], np.cumsum(sizes)])
        found = pool[np.repeat(stops[words] - total[:-1], sizes) + np.arange(total[-1])]
        keep = min(len(self.numbers), max(kept, REMEMBERED))
        for word in fresh[keep - kept :]:
            del self.numbers[word]
        self.tokens, self.ends = pool[: stops[keep]].copy(), stops[: keep + 1].copy()
        return found, total[np.concatenate([[0], np.cumsum([len(s) for s in split])])]

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids, without the space that encoding puts in front."""
        return b"".join(map(self.output.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, and whether decoding them restores it.

    The model file is sent to all executors. A null or empty text has no
    tokens. ``restored`` is false for texts that use the model's own mark for
    spaces (U+2581), which decodes to a space. One row per input row.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = model_path.rstrip("/").rpartition("/")[2]

    def start():
        model = PieceModel(SparkFiles.get(name))

        def work(ids: list, texts: list[str]) -> dict[str, object]:
            tokens, ends = model.encode(texts)
            restored = [model.decode(tokens[a:b]) == text for a, b, text in zip(ends, ends[1:], texts)]
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(tokens))
            return {"doc_id": ids, "n_tokens": np.diff(ends).astype(np.int32), "token_ids": lists, "restored": restored}

        return work

    return map_texts(docs, ENCODED, start, id_col, text_col, SPLIT)


def decode_texts(tokens: DataFrame, model_path: str, id_col: str = "doc_id", tokens_col: str = "token_ids") -> DataFrame:
    """``doc_id`` and ``text`` of every row of token ids, by the model that made them.

    No tokens, or null for them, give an empty text. One row per input row.
    """
    tokens.sparkSession.sparkContext.addFile(model_path)
    name = model_path.rstrip("/").rpartition("/")[2]

    def start():
        model = PieceModel(SparkFiles.get(name))

        def work(ids: list, rows: list) -> dict[str, list]:
            return {"doc_id": ids, "text": [model.decode(np.array(row or [], np.int32)) for row in rows]}

        return work

    return map_texts(tokens, DECODED, start, id_col, tokens_col)
