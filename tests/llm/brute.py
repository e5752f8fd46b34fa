"""Plain single-process versions of the text operators, to test against."""

import hashlib
import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UP = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(UP))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def line_report(docs):
    """{doc_id: (lines, dropped, digest)} for (doc_id, text) pairs."""
    first, lines = {}, {}
    for doc_id, text in docs:
        lines[doc_id] = [(line, line.strip(" \t\n\x0b\x0c\r").translate(UP)) for line in (text or "").split("\n")]
        for _, key in lines[doc_id]:
            first[key] = min(doc_id, first.get(key, doc_id))
    out = {}
    for doc_id, own in lines.items():
        kept = [line for line, key in own if len(key) < 10 or first[key] == doc_id]
        out[doc_id] = (len(own), len(own) - len(kept), sha("\n".join(kept)))
    return out


def contamination(docs, items, size=10):
    """{doc_id: (words, hit words, items, digest, contaminated)}."""
    windows = {}
    for item, text in items:
        own = words(text)
        width = min(size, len(own))
        for i in range(len(own) - width + 1 if own else 0):
            windows.setdefault(tuple(own[i : i + width]), set()).add(str(item))
    widths = {len(w) for w in windows}
    out = {}
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for n in widths:
            for i in range(len(own) - n + 1):
                if held := windows.get(tuple(own[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= held
        out[doc_id] = (len(own), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))
    return out


def components(docs, size=3, percent=90):
    """{doc_id: (shingles, component)} by comparing every pair."""
    sets = {}
    for doc_id, text in docs:
        own = [w for w in re.split(r"[ \t\n\x0b\f\r]+", (text or "").translate(UP)) if w]
        sets[doc_id] = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} or ({tuple(own)} if own else set())
    label = {d: d for d in sets}

    def root(d):
        while label[d] != d:
            d = label[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)) and 100 * len(x & y) >= percent * len(x | y):
                ra, rb = root(a), root(b)
                label[max(ra, rb)] = min(ra, rb)
    return {d: (len(sets[d]), root(d)) for d in ids}


def distance(a, b):
    """Edits between two sequences."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        old, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def close_runs(text, wording, edits):
    """(start, end, edits) of every run of whole words within ``edits`` of ``wording``."""
    blanks = [i for i, c in enumerate(text) if c == 32]
    runs = [(a + 1, b) for a in blanks for b in blanks if abs(b - a - 1 - len(wording)) <= edits]
    return [(a, b, d) for a, b in runs if (d := distance(text[a:b], wording)) <= edits]


def infilling(doc_id, text):
    """(units, form, prefix length, middle length, output) of one document."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = sha(f"1:{doc_id}")
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def alignments(docs, a_tokens, b_tokens):
    """{doc_id: (tokens of A, of B, groups, links, best links, counts, digest)} for (doc_id, text) pairs.

    The tokenizers are functions from a text to (id, bytes) pairs.
    """
    groups, links = {}, {}
    for doc_id, text in docs:
        a, b = (a_tokens(" " + text), b_tokens(text)) if text else ([], [])
        raw = (" " + (text or "")).encode()
        if b"".join(t for _, t in a) != raw or b"".join(t for _, t in b) != raw:
            groups[doc_id], links[doc_id] = [], []
            continue
        spans = []
        for side in (a, b):
            ends = [sum(len(t) for _, t in side[: i + 1]) for i in range(len(side))]
            spans.append([(i, e - len(t), e) for (i, t), e in zip(side, ends)])
        common = [0, *sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})]
        groups[doc_id] = [tuple([i for i, s, e in side if x <= s and e <= y] for side in spans) for x, y in zip(common, common[1:])]
        links[doc_id] = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
    counts, best = {}, {}
    for pair in (p for own in links.values() for p in own):
        counts[pair] = counts.get(pair, 0) + 1
    for (_, j), n in counts.items():
        best[j] = max(n, best.get(j, 0))
    out = {}
    for doc_id, own in groups.items():
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in own)
        found = links[doc_id]
        out[doc_id] = (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(found), sum(counts[p] == best[p[1]] for p in found), sum(counts[p] for p in found), sha(text) if own else "")
    return out
