"""Secrets in texts: values that source code or configuration assigns to names like ``db_password``.

A text is read as a program would be, wherever an assignment stands in it:

1. A lexer finds every name with an assignment sign behind it, in the forms of programming
   languages, JSON, YAML, INI and shell files, and the terms on the other side: quoted
   literals, bare values, other names, and sums of them.
2. Constants are propagated. A name on the right stands for its latest assignment before,
   or else its first one after. So a literal counts for every name that it ends up in,
   directly or through other names.
3. Literals are scored by how sensitive the best of those names is, and by how much they
   look like a secret. Literals that are added up are one value.

Three plain patterns (``PATTERNS``) are always reported as well.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.llm.staging import small_batches

#: Kind, pattern, and the group that must have a least number of characters.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
#: One of these is in every text that has a match of the first pattern.
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: How sensitive a name with one of these words is; two words stand next to each other.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "passcode": 1.0, "secret": 1.0, "secrets": 1.0,
    "credential": 0.9, "credentials": 0.9, "apikey": 0.9, "api key": 0.9, "access key": 0.9, "private key": 0.9,
    "signing key": 0.9, "encryption key": 0.9, "account key": 0.9, "license key": 0.7, "token": 0.8, "bearer": 0.8, "auth": 0.6,
}
#: Names that end in one of these describe a secret and do not hold it.
DESCRIBING = {"count", "expiry", "field", "file", "hint", "id", "label", "length", "limit", "name", "path", "policy", "size", "ttl", "type", "url"}
#: Values that stand where a secret will be filled in.
PLACEHOLDER = re.compile(r"(?i)(?:your|my|insert|enter|replace|change|example|sample|dummy|redacted|placeholder)\b.*|.*[{<%].*|(.)\1*|true|false|null|none|undefined")
LEAST_SCORE = 0.5
LEAST_LENGTH = 6

_HEAD = re.compile(r"""(?<![\w$.-])([\w$.-]++)["'\]]{0,2}+[ \t]*+(?::=|=>|=(?!=)|:(?![:/]))[ \t]*+""")
_TERM = re.compile(r"""(?:[rbuf]{1,2}(?=["']))?(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|`([^`\n]*+)`)|\$\{?([\w.]+)\}?|([^\s"'`,;(){}\[\]<>+]++)(\(?)""")
_TYPE_END = re.compile(r"[ \t]*+=(?!=)[ \t]*+")
_PLUS = re.compile(r"\s*+\+\s*+")
_SPACES = re.compile(r"[ \t]*+")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    name: str | None
    score: float | None


class _Assignment(NamedTuple):
    name: str
    literals: list[tuple[int, int, bool]]
    names: list[tuple[int, int, str]]


def pattern_matches(text: str) -> list[Finding]:
    """Matches of ``PATTERNS`` that are long enough, leftmost first and without overlaps within a kind."""
    found, lowered = [], text.lower()
    for kind, pattern, group, least in PATTERNS:
        if kind == "assign" and not any(word in lowered for word in ASSIGN_WORDS):
            continue
        found += [Finding(kind, *m.span(), m[1] if group else None, None) for m in pattern.finditer(text) if len(m[group]) >= least]
    return found


def assignments(text: str) -> Iterator[_Assignment]:
    """Every name that something is assigned to, with the places of its literals and of other names."""
    for head in _HEAD.finditer(text):
        literals, names, at = [], [], head.end()
        while term := _TERM.match(text, at):
            at = term.end()
            quoted = term.lastindex is not None and term.lastindex <= 3
            if quoted:
                literals.append((*term.span(term.lastindex), True))
            elif term[4]:
                names.append((*term.span(), term[4]))
            elif term[6]:
                break
            elif typed := _TYPE_END.match(text, at):
                at = typed.end()
                continue
            else:
                names.append((*term.span(5), term[5]))
            if plus := _PLUS.match(text, at):
                at = plus.end()
            elif not quoted or text[(at := _SPACES.match(text, at).end()):][:1] not in ('"', "'"):
                break
        if literals or names:
            yield _Assignment(head[1], literals, names)


@lru_cache(65536)
def sensitivity(name: str) -> float:
    """From 0 to 1: how likely a value of this name is a secret."""
    words = [w.lower() for w in _NAME_WORD.findall(name)]
    if not words or words[-1] in DESCRIBING:
        return 0.0
    return max(SENSITIVE.get(w, 0.0) for w in words + [f"{a} {b}" for a, b in zip(words, words[1:])])


def strength(value: str, quoted: bool) -> float:
    """From 0 to 1: how much a value looks like a secret. A bare word of letters may be prose."""
    if len(value) < LEAST_LENGTH or PLACEHOLDER.fullmatch(value) or (not quoted and value.isalpha()):
        return 0.0
    bits = sum(n * math.log2(len(value) / n) for n in Counter(value).values())
    return min(1.0, bits / 20)


def assigned_secrets(text: str) -> list[Finding]:
    """Literals that reach a sensitive name, each with the most sensitive one."""
    found = list(assignments(text))
    first, latest, sources = {}, {}, []
    for i, a in enumerate(found):
        sources.append([latest.get(name) for *_, name in a.names])
        latest[a.name] = i
        first.setdefault(a.name, i)
    best, seen = {}, set()
    for target in sorted((i for i, a in enumerate(found) if sensitivity(a.name)), key=lambda i: -sensitivity(found[i].name)):
        name, stack = found[target].name, [target]
        while stack:
            i = stack.pop()
            if i in seen:
                continue
            seen.add(i)
            literals = list(found[i].literals)
            for source, (start, end, other) in zip(sources[i], found[i].names):
                source = first.get(other) if source is None else source
                if source is None:
                    literals.append((start, end, False))
                else:
                    stack.append(source)
            value = "".join(text[start:end] for start, end, _ in literals)
            score = sensitivity(name) * strength(value, any(quoted for *_, quoted in literals))
            if score >= LEAST_SCORE:
                for start, end, _ in literals:
                    if start < end:
                        best.setdefault((start, end), Finding("literal", start, end, name, score))
    return list(best.values())


_FINDING = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("name", pa.string()), ("score", pa.float64())])
#: At equal starts, findings stand in this order.
KINDS = ["assign", "access", "hex", "literal"]


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and ``findings``: kind, start and end (code points, end exclusive), name, score.

    Kind is 'literal' for values that reach a sensitive name, and otherwise that of the
    plain pattern. Findings are ordered by start, then kind. ``docs`` has doc_id and text;
    every row gives one row, also where they repeat. A null or empty text has no findings.
    Other columns are ignored.
    """
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                found = sorted(pattern_matches(text) + assigned_secrets(text), key=lambda f: (f.start, KINDS.index(f.kind), f.end))
                rows.append([f._asdict() for f in found])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(_FINDING))], ["doc_id", "findings"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {kind}, findings array<struct<kind: string, start: long, end: long, name: string, score: double>>")
