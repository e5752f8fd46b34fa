"""Secret scan that links the parts of credentials.

Some secrets give themselves away: a value assigned to a password-like name,
a cloud access key, a long hexadecimal run. Others look like any other token
unless the parts that they work with stand nearby: a 40-character key means
little alone, but beside an access identifier or a service endpoint it opens
an account. This module finds both. Weak parts are joined by interval with
complementary parts of the same scope (a window of text around the part), and
only linked ones are reported.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from loanlens.llm.text import map_texts

#: Characters around a part in which its complements count.
SCOPE = 400

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

#: Weak parts: what they look like, and the role they play in a credential.
WEAK = (
    ("user", "identifier", re.compile(r"\b(?:user(?:name)?|login|client_id|account)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9_.@+-]{3,})", re.I | re.A)),
    ("key", "secret", re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,88}={0,2}(?![A-Za-z0-9+/=])")),
    ("endpoint", "endpoint", re.compile(r"\b(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s\"'<>]+", re.A)),
)
#: Host and path of an endpoint, without user details and query.
ADDRESS = re.compile(r":(?://[^?#]*@)?([^?#]*)")
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret"} | {kind: role for kind, role, _ in WEAK}
KINDS = tuple(ROLES)

SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("n_assign", T.LongType()),
        T.StructField("n_access", T.LongType()),
        T.StructField("n_hex", T.LongType()),
        T.StructField("n_linked", T.LongType()),
        T.StructField(
            "found",
            T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])),
        ),
        T.StructField("base_sha256", T.StringType()),
        T.StructField("spans", T.StringType()),
    ]
)


def strong_parts(text: str) -> list[tuple[str, int, int]]:
    """Secrets that need no company, per kind from left to right without overlap."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def mixed(token: str) -> bool:
    """Whether a token has digits and letters of both cases, as random keys do."""
    return token.lower() != token != token.upper() and any(c.isdigit() for c in token)


def linked_parts(text: str, strong: list[tuple[str, int, int]], scope: int) -> list[tuple[str, int, int]]:
    """Weak parts within ``scope`` characters of a part that completes them.

    A secret needs an identifier or an endpoint, an identifier needs a secret,
    and an endpoint needs a secret or an access key; a user name beside it is
    no credential. Long paths look like keys, so endpoints don't
    complete a key within an endpoint's address. Parts that overlap a strong
    one are that one.
    """
    covered = sorted((a, b) for _, a, b in strong)
    reach = [0]
    for _, b in covered:
        reach.append(max(reach[-1], b))
    heads = [a for a, _ in covered]
    weak = []
    addresses = []
    for kind, _, pattern in WEAK:
        for m in pattern.finditer(text):
            if kind == "endpoint":
                addresses.append(ADDRESS.search(text, *m.span()).span(1))
            if kind == "key" and not mixed(m[0]):
                continue
            if reach[bisect_left(heads, m.end())] <= m.start():
                weak.append((kind, *m.span()))
    if not weak:
        return []
    starts: dict[str, list[int]] = {"identifier": [], "secret": [], "endpoint": []}
    for kind, a, _ in sorted(strong + weak, key=lambda p: p[1]):
        starts[ROLES[kind]].append(a)
    starts["access"] = sorted(a for kind, a, _ in strong if kind == "access")

    def near(role: str, a: int, b: int) -> bool:
        own = starts[role]
        return bisect_right(own, b + scope) > bisect_left(own, a - scope)

    def needs(kind: str, a: int) -> tuple[str, ...]:
        if kind == "key":
            at = bisect_right(addresses, (a, len(text))) - 1
            return ("identifier",) if at >= 0 and a < addresses[at][1] else ("identifier", "endpoint")
        return ("secret",) if kind == "user" else ("access", "secret")

    return [(kind, a, b) for kind, a, b in weak if any(near(role, a, b) for role in needs(kind, a))]


def written(parts: list[tuple[str, int, int]]) -> str:
    """Parts as ``kind:start:end``, by start and then kind, joined by commas."""
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in sorted(parts, key=lambda p: (p[1], KINDS.index(p[0]), p[2])))


def scan(text: str, scope: int = SCOPE) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Strong parts of a text, and its linked weak ones; positions in code points."""
    strong = strong_parts(text)
    return strong, linked_parts(text, strong, scope)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """Secrets of every document, with their spans.

    One row per input row, repeated rows included. A null or empty text has no
    secrets: zero counts, no spans and the digest of an empty string.
    """

    def start():
        def work(ids: list, texts: list[str]) -> dict[str, list]:
            out: dict[str, list] = {name: [] for name in SCHEMA.names}
            out["doc_id"] = ids
            for text in texts:
                strong, linked = scan(text, scope)
                kinds = [kind for kind, _, _ in strong]
                for kind in ("assign", "access", "hex"):
                    out[f"n_{kind}"].append(kinds.count(kind))
                out["n_linked"].append(len(linked))
                out["found"].append([{"kind": k, "start": a, "end": b} for k, a, b in strong + linked])
                out["base_sha256"].append(hashlib.sha256(written(strong).encode()).hexdigest())
                out["spans"].append(written(strong + linked))
            return out

        return work

    return map_texts(docs, SCHEMA, start, id_col, text_col)
