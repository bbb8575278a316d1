"""Find secrets in documents with an index of trigrams.

From each rule's regular expression follow the strings that any match must
contain, and from these a Boolean query over trigrams. Per batch of documents an
inverted index lists which documents hold which of the wanted trigrams; only
documents that satisfy a rule's query are searched with its expression. A rule
without mandatory trigrams searches every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from re import _constants as codes
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import LOWER, pieces, text_bytes

_MOST_STRINGS = 64  # alternatives kept apart before a part of an expression counts as open


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``pattern`` over UTF-8 bytes; a match counts when ``group`` has ``least`` bytes."""

    kind: str
    pattern: bytes
    group: int = 0
    least: int = 1


#: Assignments of a value to a telling name, access key ids, and long hexadecimal numbers.
BASE_RULES = (
    Rule("assign", rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", rb"AKIA[A-Z0-9]{16,}"),
    Rule("hex", rb"[0-9a-f]{24,}"),
)

#: Formats of private keys and of tokens that well-known services issue.
RULES = (
    *BASE_RULES,
    Rule("private_key", rb"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("code_host_token", rb"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", rb"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", rb"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

Query = list[list[frozenset[bytes]]]  # all of: any of: all these trigrams


def trigram_query(pattern: bytes) -> Query:
    """What trigrams, in lower case, a text must hold for ``pattern`` to match; empty: nothing is mandatory."""
    clauses: Query = []
    tail = _required(_parser.parse(pattern), {b""}, clauses)
    _close(tail, clauses)
    return clauses


def _close(strings: set[bytes], clauses: Query) -> None:
    options = [frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings]
    if options and all(options):
        clauses.append(options)


def _exact(node: tuple) -> set[bytes] | None:
    """All strings that one element matches, if they are few."""
    kind, value = node
    if kind is codes.LITERAL:
        return {bytes([value]).lower()}
    if kind is codes.IN and all(k is codes.LITERAL for k, _ in value):
        return {bytes([c]).lower() for _, c in value}
    if kind is codes.SUBPATTERN:
        return _exact_all(value[3])
    if kind is codes.BRANCH:
        found = [_exact_all(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if kind is codes.MAX_REPEAT and value[1] == 1:
        inner = _exact_all(value[2])
        return None if inner is None else inner | ({b""} if value[0] == 0 else set())
    return None


def _exact_all(nodes) -> set[bytes] | None:
    strings = {b""}
    for node in nodes:
        part = _exact(node)
        if part is None or len(strings) * len(part) > _MOST_STRINGS:
            return None
        strings = {a + b for a in strings for b in part}
    return strings


def _required(nodes, strings: set[bytes], clauses: Query) -> set[bytes]:
    """Extend the strings read so far; add a clause whenever an open part ends them."""
    for node in nodes:
        part = _exact(node)
        if part is not None and len(strings) * len(part) <= _MOST_STRINGS:
            strings = {a + b for a in strings for b in part}
            continue
        _close(strings, clauses)
        strings = {b""}
        if node[0] is codes.SUBPATTERN:
            strings = _required(node[1][3], strings, clauses)
        elif part is not None:
            strings = part
    return strings


class TrigramIndex:
    """Which rows hold each of the ``wanted`` trigrams."""

    def __init__(self, wanted: set[bytes]):
        self.wanted = sorted(wanted)
        self.codes = np.array([t[0] << 16 | t[1] << 8 | t[2] for t in self.wanted], np.int64)
        self.pairs = np.zeros(1 << 16, bool)
        self.pairs[self.codes >> 8] = True

    def postings(self, raw: np.ndarray, offsets: np.ndarray) -> dict[bytes, np.ndarray]:
        rows = len(offsets) - 1
        lists = {t: np.zeros(rows, bool) for t in self.wanted}
        if len(raw) < 3 or not self.wanted:
            return lists
        low = LOWER[raw].astype(np.uint16)
        at = np.flatnonzero(self.pairs[low[:-2] << 8 | low[1:-1]])
        code = low[at].astype(np.int64) << 16 | low[at + 1].astype(np.int64) << 8 | low[at + 2]
        which = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        row = np.searchsorted(offsets, at, side="right") - 1
        found = (self.codes[which] == code) & (at + 3 <= offsets[row + 1])
        hits = np.zeros((len(self.wanted), rows), bool)
        hits[which[found], row[found]] = True
        return dict(zip(self.wanted, hits, strict=True))


@lru_cache(maxsize=8)
def _prepared(rules: tuple[Rule, ...]) -> tuple[TrigramIndex, list[tuple[Rule, re.Pattern, Query]]]:
    ready = [(rule, re.compile(rule.pattern), trigram_query(rule.pattern)) for rule in rules]
    return TrigramIndex({t for *_, query in ready for clause in query for option in clause for t in option}), ready


def scan(column: pa.Array, rules: tuple[Rule, ...] = RULES) -> Iterator[list[tuple[str, int, int]]]:
    """Per text the (kind, start, end) of its secrets in code points, end exclusive,
    by start and then in the order of the rules."""
    index, ready = _prepared(rules)
    raw, offsets = text_bytes(column)
    for low, high in pieces(offsets):
        part, bounds = raw[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        postings = index.postings(part, bounds)
        candidates = []
        for *_, query in ready:
            rows = np.ones(high - low, bool)
            for clause in query:
                any_of = np.zeros(high - low, bool)
                for option in clause:
                    any_of |= np.logical_and.reduce([postings[t] for t in option])
                rows &= any_of
            candidates.append(rows)
        for row in range(high - low):
            text = part[bounds[row]:bounds[row + 1]].tobytes()
            found = []
            for order, (rule, pattern, _) in enumerate(ready):
                if candidates[order][row]:
                    found += [(m.start(), order, m.end()) for m in pattern.finditer(text) if m.end(rule.group) - m.start(rule.group) >= rule.least]
            if found and not text.isascii():
                points = np.concatenate([[0], np.cumsum((part[bounds[row]:bounds[row + 1]] & 0xC0) != 0x80)])
                found = [(int(points[s]), order, int(points[e])) for s, order, e in found]
            yield [(ready[order][0].kind, s, e) for s, order, e in sorted(found)]


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(id, ``secrets``): an array of (kind, start, end) per row, empty where there are none.

    Offsets count code points. A null or empty text has no secrets; repeated rows
    and repeated secrets are all listed; other columns are ignored."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": k, "start": s, "end": e} for k, s, e in spans] for spans in scan(batch.column(1), rules)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["id", "secrets"])

    slim = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, secrets array<struct<kind: string, start: long, end: long>>"
    return slim.mapInArrow(search, schema).withColumnRenamed("id", id_column)


def redact_secrets(docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES,
                   mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mark``; texts without one stay as they are."""
    place = docs.columns.index(text_column)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column(place), scan(batch.column(place), rules), strict=True):
                value, kept, at = text.as_py(), [], 0
                for _, start, end in spans:
                    if start >= at:
                        kept += [value[at:start], mark]
                    at = max(at, end)
                texts.append("".join([*kept, value[at:]]) if spans else value)
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(redact, docs.schema)
