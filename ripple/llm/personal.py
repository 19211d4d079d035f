"""Personal data in texts: fixed patterns, and a tagger that knows their surroundings.

Emails, IP addresses, card and phone numbers that fit a strict pattern are
always found. A bidirectional LSTM with a CRF (``tagger``), trained on the
labelled spans of a bounded sample, adds spans that the patterns miss, such as
numbers written in another way.

The tagger reads overlapping windows. Each character takes its tag from the
window in which it lies nearest to the middle; the tags of a text are then
joined and its spans read off as a whole. All these kinds contain a digit or
an ``@``, so a span without one is no finding, and stretches of text with
neither in reach need no reading.

Null and empty texts hold nothing. Positions count code points, ends are
exclusive. Extra columns are ignored by :func:`find` and kept by :func:`mask`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm.tagger import Tagger
from ripple.session import ship_library

KINDS = ("email", "ip", "card", "phone")
WINDOW = 64
STEP = WINDOW // 2
# Labelled windows that the tagger is trained on.
TRAINING_WINDOWS = 4000

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind only saves time: a match never begins inside a run of digits.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGNAL = re.compile(r"[0-9@]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of a local part, ``@`` and a dotted domain, found from each ``@``."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything that fits a pattern, by kind and start."""
    if not _SIGNAL.search(text):
        return []
    found = [(0, a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) < 4 and int(part or 0) <= 255 for part in parts):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.where(points < 128, points, np.where((points < 0x2000) | (points > 0x2FFF), 128, 129)).astype(np.int16)


def _windows(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cells of a text in reach of a digit or ``@``, and for each the window around it."""
    signals = np.flatnonzero((codes == 64) | ((codes >= 48) & (codes <= 57)))
    cells = np.unique((signals[:, None] + np.array([-STEP, 0, STEP])) // STEP)
    cells = cells[(cells >= 0) & (cells * STEP < len(codes))]
    padded = np.zeros(len(codes) + 3 * WINDOW, np.int16)
    padded[STEP // 2:STEP // 2 + len(codes)] = codes
    return cells, padded[cells[:, None] * STEP + np.arange(WINDOW)]


def labelled_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of texts and the tags of their characters: 0, or 1 + the kind of the span they lie in."""
    codes, tags = [np.empty((0, WINDOW), np.int16)], [np.empty((0, WINDOW), np.int16)]
    for text in texts:
        own = np.zeros(len(text) + 3 * WINDOW, np.int16)
        for kind, start, end in fixed_spans(text):
            own[STEP // 2 + start:STEP // 2 + end] = 1 + kind
        cells, windows = _windows(_codes(text))
        codes.append(windows)
        tags.append(own[cells[:, None] * STEP + np.arange(WINDOW)])
    return np.concatenate(codes), np.concatenate(tags)


def train(docs: DataFrame, text: str = "text", windows: int = TRAINING_WINDOWS) -> Tagger:
    """Train on at most ``windows`` windows of texts with a digit or ``@``, labelled by the patterns."""
    ship_library(docs.sparkSession)

    def label(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first in range(0, len(frame), 100):
                codes, tags = labelled_windows(frame["text"].iloc[first:first + 100].tolist())
                # As many windows without a span as with one.
                hit = tags.any(1)
                keep = np.sort(np.concatenate([np.flatnonzero(hit), np.flatnonzero(~hit)[:max(hit.sum(), 10)]]))
                yield pd.DataFrame({"codes": [c.tobytes() for c in codes[keep]], "tags": [t.tobytes() for t in tags[keep]]})

    sample = docs.select(F.col(text).alias("text")).where(F.col("text").rlike("[0-9@]")).mapInPandas(
        label, "codes binary, tags binary").limit(windows).collect()
    tagger = Tagger(1 + len(KINDS))
    if sample:
        tagger.fit(*(np.frombuffer(b"".join(bytes(row[k]) for row in sample), np.int16).reshape(-1, WINDOW)
                     for k in ("codes", "tags")))
    return tagger


def _runs(tags: np.ndarray, first: int) -> Iterator[tuple[int, int, int]]:
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    for a, b in zip(edges, edges[1:]):
        if tags[a]:
            yield int(tags[a]) - 1, first + int(a), first + int(b)


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """What the tagger finds in each text."""
    places, windows = [], [np.empty((0, WINDOW), np.int16)]
    for row, text in enumerate(texts):
        if _SIGNAL.search(text):
            cells, own = _windows(_codes(text))
            places += [(row, int(c)) for c in cells]
            windows.append(own)
    windows = np.concatenate(windows)
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not places:
        return out
    middle = slice(STEP // 2, STEP // 2 + STEP)
    tags = np.concatenate([tagger.decode(windows[k:k + 4096])[:, middle] for k in range(0, len(windows), 4096)])
    begin = 0
    for k in range(1, len(places) + 1):  # neighbouring cells of a text are read as one
        if k == len(places) or places[k] != (places[k - 1][0], places[k - 1][1] + 1):
            row, cell = places[begin]
            text = texts[row]
            joined = tags[begin:k].ravel()[:len(text) - cell * STEP]
            out[row] += [s for s in _runs(joined, cell * STEP) if _SIGNAL.search(text, s[1], s[2])]
            begin = k
    return out


def find(docs: DataFrame, tagger: Tagger, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the spans of every text: those of the patterns (``fixed``) and those the tagger adds.

    A tagged span that touches a fixed one adds nothing.
    """
    ship_library(docs.sparkSession)
    own = docs.select(F.col(key), F.col(text))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [t or "" for t in frame.iloc[:, 1]]
            fixed = [fixed_spans(t) for t in texts]
            rows = []
            for known, more in zip(fixed, tagged_spans(tagger, texts)):
                more = [s for s in more if all(s[2] <= a or s[1] >= b for _, a, b in known)]
                rows.append([{"kind": k, "start": a, "end": b, "fixed": own}
                             for own, part in ((True, known), (False, more)) for k, a, b in part])
            yield pd.DataFrame({key: frame.iloc[:, 0], "spans": rows})

    kind = own.schema[key].dataType.simpleString()
    return own.mapInPandas(run, f"`{key}` {kind}, spans array<struct<kind:int,start:int,end:int,fixed:boolean>>")


def mask(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """``docs`` with every span replaced by the name of its kind, such as ``<email>``."""
    ship_library(docs.sparkSession)

    @F.pandas_udf("string")
    def masked(column: pd.Series) -> pd.Series:
        texts = [t or "" for t in column]
        out = []
        for raw, own, more in zip(column, texts, tagged_spans(tagger, texts)):
            parts, done = [], 0
            for start, end, kind in sorted((a, b, k) for k, a, b in fixed_spans(own) + more):
                if start >= done:
                    parts += [own[done:start], f"<{KINDS[kind]}>"]
                done = max(done, end)
            out.append(None if raw is None else "".join([*parts, own[done:]]))
        return pd.Series(out, dtype=object)

    return docs.withColumn(text, masked(text))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of each document: how much of each kind fits a pattern, and where all of it is."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    found = find(docs, train(docs))
    names = F.array(*map(F.lit, KINDS))
    fixed = F.filter("spans", lambda s: s["fixed"])

    def listed(spans) -> F.Column:
        order = F.array_sort(F.transform(spans, lambda s: F.struct(s["kind"], s["start"], s["end"])))
        return F.array_join(F.transform(order, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def count(kind: int) -> F.Column:
        return F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(listed(fixed), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
