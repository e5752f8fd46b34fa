"""MinHash groups, fill-in-the-middle forms and token alignment against brute force, on invented rows."""

import os
import random

import brute
import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.llm import fill_in_middle, minhash, token_alignment

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, n long, piece string, bucket long"


def near_copies():
    """Invented texts of all lengths with edited copies, shared passages and odd rows."""
    rng = random.Random(5)
    passages = [[f"p{rng.randrange(300)}" for _ in range(25)] for _ in range(6)]
    texts = [None, "", " \n", "one", "ONE", "one two", "z" * 9000]
    for i in range(90):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.choice([3, 8, 40, 150]))] + rng.choice(passages) * (i % 2)
        texts.append(" ".join(words))
        for _ in range(3):
            words = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 12))):
                words[rng.randrange(len(words))] = f"e{rng.randrange(900)}"
            texts.append(" ".join(words))
    return list(enumerate(texts))


def table(spark, rows):
    return spark.createDataFrame([(i, t, i, "clash", 1) for i, t in rows], SCHEMA)


@pytest.mark.parametrize("size", [2, 5])
def test_minhash_finds_every_link(spark, size):
    rows = near_copies()
    want = {i: (n, c, c == i) for i, (n, c) in brute.components(rows, size, 80).items()}
    found = minhash.deduplicate(table(spark, rows + rows[3:9]), size=size).collect()
    assert sorted(map(tuple, found)) == sorted((i, *want[i]) for i, _ in rows + rows[3:9])
    assert sum(not kept for *_, kept in want.values()) > 50


def test_sketches_agree_as_often_as_sets_do():
    rng = np.random.default_rng(1)
    shares = []
    for _ in range(40):
        pool = np.unique(rng.integers(0, 2**63, 60, np.uint64) * np.uint64(2))
        shares.append((minhash.sketch(pool[:50], 576) == minhash.sketch(pool[10:], 576)).mean())
    assert abs(np.mean(shares) - 40 / 60) < 0.03


def infilling_rows():
    rng = random.Random(2)
    odd = [None, "", "a", " ", "É日🎉x", "has <M> inside", "x" * 20_000, "\n".join("ab1 " * 3000)]
    return list(enumerate(odd + ["".join(rng.choice(["word", " ", "7", "é", "\n", "Zed"]) for _ in range(rng.randint(1, 60))) for _ in range(150)]))


def test_infilling_forms_and_their_return(spark, monkeypatch):
    rows = infilling_rows()
    found = fill_in_middle.fill_in_middle(table(spark, rows + rows[9:12] + [(9, "another text"), (None, "no id")])).collect()
    want = []
    for i, text in rows + rows[9:12] + [(9, "another text")]:
        *numbers, output = brute.infilling(i, text)
        want.append((i, *numbers, brute.sha(output), brute.sha(text or ""), output))
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    back = fill_in_middle.restore(spark.createDataFrame(found)).collect()
    assert sorted(map(tuple, back)) == sorted((i, t or "") for i, t in rows + rows[9:12] + [(9, "another text")])


def libraries():
    """Both tokenizers on whole texts, as functions that return (id, bytes) pairs."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    letters = token_alignment.byte_letters()

    def spelled(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    return (lambda text: [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(text, add_special_tokens=False).ids]), (lambda text: [(i, spelled(i)) for i in b.encode(text)])


@pytest.mark.parametrize(("sent", "remembered"), [(2_000_000, 400_000), (40, 10)])
def test_alignment_of_whole_texts(spark, monkeypatch, sent, remembered):
    monkeypatch.setattr(token_alignment, "PAIRS_SENT", sent)
    monkeypatch.setattr(token_alignment, "REMEMBERED", remembered)
    monkeypatch.setattr(token_alignment, "LINKS_READ", sent // 2)
    odd = [None, "", " ", "\n", "a  b \n\n c", "don't \t stop\r\n now", "日本語 🎉 ünï", "<s> <|endoftext|> <0x41>", "has ▁ mark", "nul \0 \x1f\xa0 x　 y", "q" * 400]
    rng = random.Random(8)
    rows = list(enumerate(odd + [" ".join(rng.choice(["token", "isation", "Über", "re-run", "2024", "the", "xqz,"]) for _ in range(30)) for _ in range(25)]))
    rows += [(99, rows[-1][1])]
    report, links = token_alignment.align_tokens(table(spark, rows), f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model")
    assert {r[0]: tuple(r[1:]) for r in report.collect()} == brute.alignments(rows, *libraries())
    assert links.agg(F.sum("n")).first()[0] == report.agg(F.sum("n_links")).first()[0]
    # The report is made from the stored alignment, so no text is tokenized a second time.
    assert report.inputFiles() and all("/aligned" in file for file in report.inputFiles())


def test_empty_tables(spark):
    none = table(spark, [(1, "x")]).limit(0)
    assert not minhash.deduplicate(none).collect()
    assert not fill_in_middle.fill_in_middle(none).collect()
    assert not token_alignment.align_tokens(none, f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model")[0].collect()
