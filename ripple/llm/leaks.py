"""Benchmark decontamination: find and remove benchmark passages in training texts.

Texts are lower-cased (A-Z) and cut into words of letters, digits and
non-ASCII characters. Every run of ``width`` words of a benchmark item is a
window; an item with fewer words is one window as a whole. The windows'
hashes travel to the tasks as one small set. Each task hashes all windows of
its texts at once, looks them up, and compares the words of every hit, so a
hash collision never counts.

A benchmark is sent in blocks of bounded size, one scan for each, so a
benchmark of any size works; the usual one fits one block.

Null and empty texts have no words and no hits. Items without an id or
without words take no part. Repeated rows are judged alike. Extra columns,
whatever their names, stay in the input row, which :func:`scan` returns as one
column and :func:`remove` unpacks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm.batches import Piece, pieces
from ripple.llm.rolling import BYTE_VALUES, SpanHash
from ripple.session import ship_library

WINDOW_WORDS = 10
# Benchmark text sent to the tasks at once.
BLOCK_BYTES = 8 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_FILTER_BITS = 20

HITS = "array<struct<word:int,words:int,start:int,stop:int>>"


class Words:
    """The words of a piece: where each begins and ends, and their hashes."""

    def __init__(self, piece: Piece):
        self.data = _LOWER[piece.data]
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = _IN_WORD[self.data]
        begins = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        cuts = piece.offsets[1:-1]  # a word ends where its text ends
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        begins[cuts] = True
        ends[cuts] = True
        self.starts = np.flatnonzero(begins[:-1])
        self.stops = np.flatnonzero(ends)
        self.bounds = np.searchsorted(self.starts, piece.offsets)
        self.hashes = SpanHash(SpanHash(BYTE_VALUES[self.data]).of(self.starts, self.stops))

    def text(self, first: int, count: int) -> bytes:
        return b" ".join(self.data[self.starts[k]:self.stops[k]].tobytes()
                         for k in range(first, first + count))


class Windows:
    """The windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[str, str]], width: int):
        self.items: dict[bytes, set[str]] = defaultdict(set)
        hashes = defaultdict(list)
        for piece in pieces(pa.array([text for _, text in items], pa.string())):
            words = Words(piece)
            for row in range(piece.last - piece.first):
                low, high = int(words.bounds[row]), int(words.bounds[row + 1])
                size = min(width, high - low)
                if not size:
                    continue
                own = words.hashes.all_of_length(size)[low:high - size + 1]
                hashes[size].append(own)
                for first in range(low, high - size + 1):
                    self.items[words.text(first, size)].add(items[piece.first + row][0])
        self.sizes = {}
        for size, found in hashes.items():
            marks = np.zeros(1 << _FILTER_BITS, bool)
            own = np.unique(np.concatenate(found))
            marks[own & np.uint64((1 << _FILTER_BITS) - 1)] = True
            self.sizes[size] = (marks, own)

    def find(self, words: Words) -> Iterator[tuple[int, int, set[str]]]:
        """Every window found within one text: its first word, its size and its items."""
        for size, (marks, own) in self.sizes.items():
            hashes = words.hashes.all_of_length(size)
            at = np.flatnonzero(marks[hashes & np.uint64(len(marks) - 1)])
            at = at[own[np.minimum(np.searchsorted(own, hashes[at]), len(own) - 1)] == hashes[at]]
            text = np.searchsorted(words.bounds, at, "right")
            for first in at[at + size <= words.bounds[text]].tolist():
                if items := self.items.get(words.text(first, size)):
                    yield first, size, items


def _merged(runs: list[tuple[int, int, int, int]]) -> list[dict]:
    """Maximal runs of hit words, from runs (first word, past last, first byte, past last)."""
    out: list[list[int]] = []
    for first, last, start, stop in sorted(runs):
        if out and first <= out[-1][1]:
            if last > out[-1][1]:
                out[-1][1], out[-1][3] = last, stop
        else:
            out.append([first, last, start, stop])
    return [{"word": a, "words": b - a, "start": c, "stop": d} for a, b, c, d in out]


def _scan_block(windows: Windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros(batch.num_rows, np.int64)
            hits, items = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
            for piece in pieces(batch.column("text")):
                words = Words(piece)
                counts[piece.first:piece.last] = np.diff(words.bounds)
                runs, found = defaultdict(list), defaultdict(set)
                for first, size, names in windows.find(words):
                    row = int(np.searchsorted(words.bounds, first, "right")) - 1
                    base, low = int(piece.offsets[row]), int(words.bounds[row])
                    runs[row].append((first - low, first - low + size, int(words.starts[first]) - base,
                                      int(words.stops[first + size - 1]) - base))
                    found[row] |= names
                for row, new in runs.items():
                    k = piece.first + row
                    old = [(h["word"], h["word"] + h["words"], h["start"], h["stop"]) for h in hits[k]]
                    hits[k] = _merged(old + new)
                    items[k] = sorted(found[row].union(items[k]))
            columns = {"n_words": pa.array(counts), "hits": pa.array(hits, batch.schema.field("hits").type),
                       "items": pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("text"), *columns.values()],
                ["row", "text", *columns])
    return run


def _blocks(benchmark: DataFrame, item: str, text: str, limit: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of at most about ``limit`` bytes."""
    block, size = [], 0
    rows = benchmark.select(F.col(item).cast("string"), text).where(f"`{item}` is not null and `{text}` is not null")
    for name, words in rows.toLocalIterator():
        if size and size + len(words) > limit:
            yield block
            block, size = [], 0
        block.append((name, words))
        size += len(words)
    yield block


def scan(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
         item_text: str = "text", width: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each input row (``row``) with its text, word count, runs of hit words and items found.

    ``hits`` holds maximal runs: first word, number of words, and the bytes
    they cover in the UTF-8 text. ``items`` are the ids of the items with a
    window in the text, sorted as strings.
    """
    ship_library(docs.sparkSession)
    out = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"),
                      F.expr(f"cast(array() as {HITS})").alias("hits"),
                      F.expr("cast(array() as array<string>)").alias("items"))
    schema = out.select("row", "text", F.lit(0).cast("long").alias("n_words"), "hits", "items").schema
    for block in _blocks(benchmark, item, item_text, block_bytes):
        out = out.select("row", "text", "hits", "items").mapInArrow(
            _scan_block(Windows(block, width)), schema)
    return out


def remove(docs: DataFrame, benchmark: DataFrame, how: str = "document", text: str = "text", **options) -> DataFrame:
    """``docs`` without what it shares with the benchmark; the columns stay as they are.

    ``how="document"`` drops every text with a hit, ``how="span"`` cuts the
    hit runs out of the text and keeps the rest.
    """
    found = scan(docs, benchmark, text=text, **options)
    if how == "document":
        return found.where(F.size("hits") == 0).select("row.*")
    if how != "span":
        raise ValueError(f"how must be document or span, not {how!r}")
    # Runs are byte ranges: the kept bytes lie between one run's end and the next one's start.
    raw = F.col("text").cast("binary")
    starts = F.concat(F.array(F.lit(0)), F.col("hits.stop"))
    stops = F.concat(F.col("hits.start"), F.array(F.octet_length("text")))
    kept = F.aggregate(
        F.arrays_zip(starts.alias("a"), stops.alias("b")), F.lit(b""),
        lambda done, gap: F.concat(done, F.substring(raw, gap["a"] + 1, gap["b"] - gap["a"])))
    cut = F.when(F.size("hits") > 0, F.decode(kept, "UTF-8")).otherwise(F.col("text"))
    return found.select(*[cut.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items.

    ``items_sha256`` is the digest of the comma-joined item ids.
    """
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    found = scan(docs, spark.read.parquet(f"{base}/benchmark.parquet"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["words"])
    return found.select(
        "row.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
