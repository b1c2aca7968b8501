"""Secrets in source code, configuration and prose.

Two views of a text are joined: known token formats, found by pattern, and a lexer that
turns source and configuration syntax into name-literal pairs. Names that stand for a
literal are followed through later assignments, and a literal counts as a secret when a
sensitive name receives it.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from fundcast.llm.support import map_rows

KINDS = ("assign", "access", "hex", "literal")
MIN_SCORE = 1.0

_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                     r"([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

# Words in a name that make its value sensitive, with their weight.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0,
             "token": 0.8, "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "private": 0.5,
             "auth": 0.6, "key": 0.5, "access": 0.3, "signing": 0.4, "encryption": 0.4}
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# A declared type: names with their brackets, joined by "|", as in "str | None" or "&'static str".
_TYPE_PART = r"(?:[A-Za-z_][\w.]*+(?:::[\w.]++)*+)?+(?>[\[<](?:[^=\n:]|::)*[\]>])?+[?!]?+"
_TYPE = rf"(?:&'\w++[ \t]++|[&*])*+{_TYPE_PART}(?:[ \t]*+\|[ \t]*+{_TYPE_PART})*+"
_PAIR = re.compile(rf"""(?<![\w.-])["']?(?P<name>[A-Za-z_][\w.-]*+)["']?
    (?:\[\w*+\](?=[ \t]*+=[ \t]*+["']))?+[ \t]*+
    (?:(?::[ \t]*+{_TYPE}|string\b)(?:[ \t]++=(?![=>])|=(?=[ \t]*+["']))|:=|=>|=(?!=)|:(?!:))[ \t]*+
    (?:"(?P<double>[^"\n]*)"|'(?P<single>[^'\n]*)'|(?P<bare>[^\s"',;(){{}}\[\]]+))""", re.VERBOSE)


def known_formats(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of assigned secrets, access key ids and long hex strings."""
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    return found + [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]


def name_weight(name: str) -> float:
    """How sensitive a name is, from its parts: ``dbPassword``, ``API_KEY``, ``auth.token``."""
    parts = [p.lower() for p in _NAME_PART.findall(name)]
    joined = {a + b for a, b in zip(parts, parts[1:])}
    return sum(SENSITIVE.get(p, 0.0) for p in {*parts, *joined})


def literal_weight(literal: str) -> float:
    """How much a literal looks like a secret: 0 to 1 from its bits per character.

    Short literals, placeholders in brackets and values with white space weigh 0.
    """
    if len(literal) < 8 or re.search(r"\s|^[<${%]", literal):
        return 0.0
    n = len(literal)
    bits = -sum(c / n * math.log2(c / n) for c in Counter(literal).values())
    return min(1.0, max(0.0, bits) / 3)


def assigned_literals(text: str, min_score: float = MIN_SCORE) -> list[tuple[int, int, str]]:
    """Spans of literals that reach a sensitive name, directly or through other names.

    A bare value that names an earlier constant stands for that constant's literal. A
    literal's score is the weight of the most sensitive name that receives it times
    (0.5 + its own weight); from ``min_score`` on it is a secret.
    """
    constants: dict[str, tuple[int, int]] = {}
    own_weight: dict[tuple[int, int], float] = {}  # a long literal with many names is weighed once
    found: dict[tuple[int, int], float] = {}
    for m in _PAIR.finditer(text):
        kind = m.lastgroup
        span = constants.get(m[kind]) if kind == "bare" else None
        span = span or m.span(kind)
        constants[m["name"]] = span
        if name := name_weight(m["name"]):
            if span not in own_weight:
                own_weight[span] = literal_weight(text[slice(*span)])
            if own := own_weight[span]:
                found[span] = max(found.get(span, 0.0), name * (0.5 + own))
    return [(*span, "literal") for span, score in found.items() if score >= min_score]


def scan_text(text: str | None) -> list[tuple[int, int, str]]:
    """All secret spans of one text by start, then kind as in ``KINDS``; none for null.

    A literal that lies within a span of a known format is not reported again.
    """
    text = text or ""
    known = sorted(known_formats(text))
    starts = [a for a, _, _ in known]
    reach = list(accumulate((b for _, b, _ in known), max))  # the furthest end so far
    extra = [s for s in (assigned_literals(text) if "=" in text or ":" in text else [])
             if not (at := bisect_right(starts, s[0])) or reach[at - 1] < s[1]]
    return sorted(known + extra, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) for every row of ``docs``.

    Positions count code points of the whole text, the end exclusive. Null and empty texts
    have no spans; repeated rows are scanned alike.
    """
    def make():
        def scan(batch: pa.RecordBatch) -> dict:
            return {"doc_id": batch["doc_id"].cast(pa.int64()),
                    "spans": [[{"kind": k, "start": a, "end": b} for a, b, k in scan_text(t)]
                              for t in batch["text"].to_pylist()]}

        return scan

    return map_rows(docs.select("doc_id", "text"), make,
                    "doc_id bigint, spans array<struct<kind: string, start: int, end: int>>")
