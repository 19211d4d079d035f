"""Secret scan: every rule of a rule set in one pass over the bytes of a text.

All rules are compiled into one deterministic automaton (see ``automaton``).
Texts are cut after bytes that no secret can contain, and many cuts advance
together, one byte a step. Only where the automaton accepts are the matches
located, rule by rule, with the same kind of automaton. A rule's matches are
the leftmost ones that do not overlap; one that is too short to be a secret is
dropped, and the search goes on behind it.

Null and empty texts have no secrets. Positions count code points, ends are
exclusive.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm.automaton import Automaton
from ripple.llm.batches import pieces
from ripple.session import ship_library


def either_case(word: str) -> str:
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in word)


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds a match; it counts if ``secret``, a stricter form of it, fits it as a whole.

    Every secret contains a match of ``signal``, which the joint pass looks for.
    """

    kind: str
    pattern: str
    secret: str
    signal: str


_NAME = "(" + "|".join(map(either_case, ("password", "passwd", "secret", "token", "api_?key"))) + ")"
_ASSIGNED = _NAME + r"""["']?\x20*[:=]"""
_VALUE = r"""\x20*["']?[A-Za-z0-9+/_.=-]"""
_KEY_HEADER = "-----BEGIN [A-Z ]*PRIVATE KEY-----"
_WEB_TOKEN = r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"

#: A credential assigned to a name, a cloud access key, a long hexadecimal key,
#: and two formats found by their frame: private key headers and signed web tokens.
RULES = (
    Rule("assign", _ASSIGNED + _VALUE + "+", _ASSIGNED + _VALUE + "{6,}", _ASSIGNED),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{16,}", "AKIA"),
    Rule("hex", "[0-9a-f]+", "[0-9a-f]{24,}", "[0-9a-f]{24}"),
    Rule("private_key", _KEY_HEADER, _KEY_HEADER, "-----BEGIN "),
    Rule("web_token", _WEB_TOKEN, _WEB_TOKEN, "eyJ"),
)
BASE_KINDS = ("assign", "access", "hex")

# Bytes that one lane of the joint pass covers, give or take the way to the next cut.
LANE_BYTES = 1024


class Scanner:
    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.joint = Automaton([r.signal for r in rules], anywhere=True)
        self.matchers = [Automaton([r.pattern], anywhere=False) for r in rules]
        self.checks = [Automaton([r.secret], anywhere=False) for r in rules]
        #: Bytes that no match contains: texts may be cut there.
        self.cuts = ~np.any([m.alphabet for m in self.matchers], axis=0)

    def hot_ranges(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
        """Byte ranges in which some rule accepts; no match crosses their ends."""
        if not len(data):
            return []
        auto = self.joint
        kinds = auto.classes[data]
        ends = np.flatnonzero(self.cuts[data]) + 1
        wanted = np.arange(LANE_BYTES, len(data), LANE_BYTES)
        place = np.searchsorted(ends, wanted)
        cuts = ends[place[place < len(ends)]]
        bounds = np.unique(np.concatenate([offsets, cuts, [0, len(data)]]))
        starts, sizes = bounds[:-1], np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        width = auto.table.shape[1]
        flat, accepting = (auto.table * width).ravel(), np.repeat(auto.accepts, width)
        state = np.full(len(starts), auto.start * width, np.int32)
        hit = np.zeros(len(starts), bool)
        alive = np.searchsorted(-sizes, -np.arange(int(sizes[0])), "left")  # lanes longer than each step
        for step, n in enumerate(alive.tolist()):
            now = flat[state[:n] + kinds[starts[:n] + step]]
            state[:n] = now
            hit[:n] |= accepting[now]
        return sorted((int(a), int(a + n)) for a, n in zip(starts[hit], sizes[hit]))

    def matches(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, end, rule) of every secret in a hot range, in byte positions."""
        found, begin = [], 0
        cuts = np.flatnonzero(self.cuts[np.frombuffer(data, np.uint8)]).tolist()
        for cut in [*cuts, len(data)]:
            part = data[begin:cut]
            if self.joint.longest(part, 0) >= 0:
                for rule in range(len(self.rules)):
                    found += [(begin + a, begin + b, rule) for a, b in self._rule_matches(rule, part)]
            begin = cut + 1
        return found

    def _rule_matches(self, rule: int, data: bytes) -> Iterator[tuple[int, int]]:
        place = 0
        while place < len(data):
            end = self.matchers[rule].longest(data, place)
            if end < 0:
                place += 1
                continue
            if self.checks[rule].longest(data[place:end], 0) == end - place:
                yield place, end
            place = end

    def spans(self, column: pa.Array) -> list[list[dict]]:
        """The secrets of each text of a column, by start and then rule."""
        out: list[list[dict]] = [[] for _ in range(len(column))]
        for piece in pieces(column, 16 << 20):
            for start, stop in self.hot_ranges(piece.data, piece.offsets):
                row = int(np.searchsorted(piece.offsets, start, "right")) - 1
                base = int(piece.offsets[row])
                raw = piece.data[start:stop]
                points = np.cumsum((raw & 0xC0) != 0x80)
                before = int(np.count_nonzero((piece.data[base:start] & 0xC0) != 0x80))
                for a, b, rule in self.matches(raw.tobytes()):
                    out[piece.first + row].append({
                        "kind": self.rules[rule].kind, "rule": rule,
                        "start": before + int(points[a]) - 1, "end": before + int(points[b - 1])})
        for spans in out:
            spans.sort(key=lambda s: (s["start"], s["rule"]))
        return out


SPANS = "array<struct<kind:string,rule:int,start:int,end:int>>"


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the secrets (``spans``) of every text."""
    ship_library(docs.sparkSession)
    scanner = Scanner(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("rule", pa.int32()),
                                   ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = pa.array(scanner.spans(batch.column(1)), kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), spans], [key, "spans"])

    own = docs.select(key, text)
    return own.mapInArrow(run, own.select(key, F.expr(f"cast(array() as {SPANS})").alias("spans")).schema)


def _digest(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> F.Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of each document: how many of each base kind, and where all of them are."""
    found = scan(spark.read.parquet(f"{base}/documents.parquet"))
    of_base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(_count, BASE_KINDS), F.sha2(_digest(of_base), 256).alias("base_sha256"),
                        _digest(F.col("spans")).alias("spans"))
