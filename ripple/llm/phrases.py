"""Phrase mining: word sequences that occur far more often than their parts suggest.

Most word sequences of a corpus are rare, so no text is built for them. Every
sequence gets a fingerprint from prefix sums over its words' hashes, and a shuffle
adds up how often each fingerprint occurs. A longer sequence is only counted if its
two-word parts may be frequent. Last, the text of frequent fingerprints is read
where they occur, with a pointer to the first occurrence, and counted again by the
text itself: fingerprints that collide let too much through, and this count
corrects it.

Texts are lower-cased (A-Z only) and cut into pieces at punctuation and line ends;
phrases never cross a cut. Groups (``by``) are counted apart, null as ``und``. Null
and empty texts have no words, repeated rows count each time, other columns are
not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripple.llm.batches import pieces
from ripple.llm.bitmap import bitmap, marked
from ripple.llm.rolling import BYTE_VALUES, SpanHash, mix
from ripple.session import ship_library, stage_table

LONGEST = 5
# Bytes of text counted together before the counts leave a task.
CHUNK_BYTES = 2 << 20

_WORD, _BLANK, _CUT = 0, 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b" \t")] = _BLANK
_KINDS[list(b".,;:!?\n\v\f\r")] = _CUT
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """The words of many texts in order: ``ids`` in ``vocabulary``; the piece and the row each lies in."""

    ids: np.ndarray
    piece: np.ndarray
    row: np.ndarray
    vocabulary: pa.Array

    def __post_init__(self):
        """Hash the vocabulary, not every word of the text."""
        _, places, data = self.vocabulary.buffers()
        bounds = np.frombuffer(places, np.int64, len(self.vocabulary) + 1) if places else np.zeros(1, np.int64)
        raw = np.frombuffer(data, np.uint8)[:bounds[-1]] if data else np.empty(0, np.uint8)
        self.hashes = SpanHash(BYTE_VALUES[raw]).of(bounds[:-1], bounds[1:])[self.ids]

    def spans(self, size: int) -> np.ndarray:
        """The first words of all sequences of ``size`` words within a piece."""
        last = len(self.ids) - size + 1
        return np.flatnonzero(self.piece[:max(last, 0)] == self.piece[size - 1:])


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of texts that lie one after the other in ``data``."""
    kinds = _KINDS[data]
    inside = kinds == _WORD
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    starts[heads] = inside[heads]
    cuts = kinds == _CUT
    piece = np.cumsum(cuts)
    starts = np.flatnonzero(starts)
    row = np.searchsorted(offsets, starts, "right") - 1
    letters = np.flatnonzero(inside)
    bounds = np.append(np.searchsorted(letters, starts), len(letters)).astype(np.int64)
    text = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(_LOWER[data[letters]]))
    coded = text.dictionary_encode()
    # Rows are numbered too, so that no sequence crosses from one text into the next.
    return Words(coded.indices.to_numpy(), piece[starts] + row, row, coded.dictionary)


@dataclass
class Chunk:
    """Words of some rows of a batch, the number of each word's group, and the names of the groups."""

    words: Words
    group: np.ndarray
    names: pa.Array
    rows: pa.RecordBatch

    def __post_init__(self):
        names = [np.frombuffer(f"{name} ".encode(), np.uint8) for name in self.names.to_pylist()]
        seeds = [SpanHash(BYTE_VALUES[name]).all_of_length(len(name))[0] for name in names]
        self._seeds = np.array(seeds, np.uint64)[self.group]
        self._sums = SpanHash(self.words.hashes)

    def fingerprints(self, size: int) -> np.ndarray:
        """The fingerprint of ``size`` words from each word on; it differs between groups."""
        spans = self._sums.all_of_length(size)
        return mix(spans + self._seeds[:len(spans)] + np.uint64(size)).view(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in batches:
        groups = pc.fill_null(batch.column("by"), "und").dictionary_encode()
        for piece in pieces(batch.column("text"), CHUNK_BYTES):
            if len(piece.data):
                words = words_of(piece.data, piece.offsets)
                yield Chunk(words, groups.indices.to_numpy()[piece.first + words.row], groups.dictionary,
                            batch.slice(piece.first, piece.last - piece.first))


def _count(docs: DataFrame, sizes: range, least: int, known: np.ndarray | None) -> DataFrame:
    """Fingerprints of ``sizes`` words that occur ``least`` times; their two-word parts must be in ``known``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            rare = None if known is None else np.cumsum(np.append(0, ~marked(known, chunk.fingerprints(2))))
            for size in sizes:
                first = chunk.words.spans(size)
                if rare is not None:
                    first = first[rare[first + size - 1] == rare[first]]
                found, n = np.unique(chunk.fingerprints(size)[first], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["print", "n"])

    found = docs.mapInArrow(run, "print bigint, n bigint")
    return found.groupBy("print").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("print")


def _texts(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Exact counts of all words, and of the longer sequences whose fingerprints are in ``known``."""
    key = docs.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            words, group = chunk.words, chunk.group
            begin = np.searchsorted(words.row, np.arange(len(chunk.rows)))  # each row's first word
            rank = pc.rank(chunk.rows.column("key"), tiebreaker="first").to_numpy()[words.row]
            for size in range(1, LONGEST + 1):
                first = words.spans(size)
                own = chunk.fingerprints(size)[first]
                if size > 1:
                    hit = marked(known, own)
                    first, own = first[hit], own[hit]
                order = np.argsort(rank[first], kind="stable")  # so that the first row by key is pointed to
                first, own = first[order], own[order]
                while len(first):
                    _, example, which = np.unique(own, return_index=True, return_inverse=True)
                    example = first[example]
                    # The text decides: what only shares its fingerprint waits for the next turn.
                    same = group[first] == group[example][which]
                    for k in range(size):
                        same &= words.ids[first + k] == words.ids[example + k][which]
                    parts = [words.vocabulary.take(pa.array(words.ids[example + k])) for k in range(size)]
                    row = words.row[example]
                    yield pa.RecordBatch.from_arrays(
                        [chunk.names.take(pa.array(group[example])),
                         pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())).cast(pa.string()),
                         pa.array(np.full(len(example), size, np.int32)),
                         pa.array(np.bincount(which[same], minlength=len(example))),
                         chunk.rows.column("key").take(pa.array(row)), pa.array(example - begin[row])],
                        ["by", "phrase", "size", "n", "key", "word"])
                    first, own = first[~same], own[~same]

    found = docs.mapInArrow(run, f"by string, phrase string, size int, n bigint, key {key}, word bigint")
    return found.groupBy("by", "phrase", "size").agg(
        F.sum("n").alias("n"), F.min(F.when(F.col("key").isNotNull(), F.struct("key", "word"))).alias("first"))


def count_phrases(docs: DataFrame, least: int = 100, by: str = "lang", key: str = "doc_id", text: str = "text") -> DataFrame:
    """All words, and all phrases of 2 to 5 words that occur ``least`` times.

    Returns ``by``, ``phrase``, ``size``, ``n`` and ``first``: the first row by
    ``key`` that has the phrase, and at which of its words (from 0).
    """
    ship_library(docs.sparkSession)
    own = docs.select(F.col(by).cast("string").alias("by"), F.col(key).alias("key"), F.col(text).alias("text"))
    known = bitmap(_count(own.drop("key"), range(2, 3), least, None))
    known = known | bitmap(_count(own.drop("key"), range(3, LONGEST + 1), least, known))
    return _texts(own, known).where((F.col("size") == 1) | (F.col("n") >= least))


def cut_score() -> Column:
    """1000 ``a`` ``total`` / (``l`` ``r``), rounded down; the products may take up to 38 digits."""
    wide = "cast({} as decimal(19, 0))".format
    return F.expr(f"({wide('a * 1000')} * {wide('total')}) div ({wide('l')} * {wide('r')})")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, by: str = "lang",
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``top`` phrases of each group whose words keep together.

    A phrase that occurs ``a`` times among ``n`` words, cut into two parts that
    occur ``l`` and ``r`` times, scores 1000 a n / (l r), rounded down; the
    lowest-scoring cut counts, the first of equal ones. A phrase inside a longer one
    that occurs as often is dropped. Ranked by score, then ``a``, then the text. ``key`` and
    ``word`` point to the first occurrence.
    """
    counts = stage_table(count_phrases(docs, least, by, key, text), "phrase_counts")
    total = counts.where("size = 1").groupBy("by").agg(F.sum("n").alias("total"))
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))

    def part(first, length):
        return F.array_join(F.slice("words", first, length), " ")

    # Every longer phrase around this one is as rare as the one with just one more word, or rarer.
    inner = phrases.where("size > 2").select(
        "by", F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase"),
        F.col("n").alias("longer")).groupBy("by", "phrase").agg(F.max("longer").alias("longer"))
    whole = phrases.join(inner, ["by", "phrase"], "left").where("longer is null or longer < n")

    cuts = whole.select("by", "phrase", F.col("n").alias("a"), "first", "words", "size",
                        F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("by", "phrase", "a", "first", "k", part(F.lit(1), F.col("k")).alias("left"),
                       part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("by", F.col("phrase").alias(side), F.col("n").alias(name)), ["by", side])
    lowest = cuts.join(total, "by").groupBy("by", "phrase", "a", "first", F.col("total").alias("n")).agg(
        F.min(F.struct(cut_score().alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("by").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return lowest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        F.col("by").alias(by), "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score",
        F.col("first.key").alias(key), "first.word")


def document_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 most telling phrases of each language."""
    return collocations(spark.read.parquet(f"{base}/documents.parquet"))
