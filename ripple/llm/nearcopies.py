"""Near-duplicate documents by MinHash, confirmed on the full shingle sets.

A document's set holds the hashes of its distinct runs of ``words`` words.
One pass of one-permutation hashing fills 512 bins; an empty bin borrows from
a filled one chosen by a fixed random order of its own (optimal
densification), so short documents compare fairly too. Eight bins at a time
make 64 banded buckets.

1. Documents with equal sets become one class, represented by its smallest id.
2. In every bucket each class is paired with one centre only: a star, so pairs
   grow with the members and not with their square. The centre is the class that
   shares most places in buckets, as the text does from which copies were made.
3. The pairs are confirmed on the full sets, and the links give components.
4. A star misses a link between two members that both differ from its centre.
   Two sets differ from each other exactly where their differences from the
   centre do not coincide. So a member outside its centre's component can only be
   linked to members that share many of its differences, and their rarest
   common one stands early enough in both lists to leave room for the others.
   Members are joined on such differences, not on the bucket, and the pairs are
   confirmed on the full sets.

A link of the given similarity shares a bucket with a probability of 1 - 8e-6
at 0.8, more above. Nothing is capped.

A document with fewer than ``words`` words has one shingle, the whole text;
one without words, or null, has none and is linked with nothing. A row
without an id belongs to the class of an equal text, if there is one. Rows that
share an id count as one document. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripple.llm.batches import Piece, pieces
from ripple.llm.bitmap import bitmap, marked
from ripple.llm.graph import components
from ripple.llm.rolling import BYTE_VALUES, SpanHash, mix
from ripple.session import ship_library, stage_table

BINS, ROWS = 512, 8

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, bool)
_IN_WORD[[32, *range(9, 14)]] = False
#: For each bin the random order in which it tries the others.
_BORROW = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1).argsort(axis=1).astype(np.uint16)
_ROW_WEIGHTS = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(piece: Piece, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a piece."""
    data = _LOWER[piece.data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = piece.offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    begins[cuts] = ends[cuts] = True
    starts, stops = np.flatnonzero(begins[:-1]), np.flatnonzero(ends)
    spans = SpanHash(SpanHash(BYTE_VALUES[data]).of(starts, stops))
    hashes = spans.all_of_length(words)
    bounds = np.searchsorted(starts, piece.offsets).tolist()
    for low, high in zip(bounds, bounds[1:]):
        if high - low >= words:
            yield np.unique(hashes[low:high - words + 1])
        else:
            yield spans.of(np.array([low]), np.array([high])) if high > low else hashes[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin, with empty bins filled from others."""
    bins = (shingles >> np.uint64(64 - 9)).astype(np.int64)
    firsts = np.flatnonzero(np.diff(bins, prepend=-1))
    filled = bins[firsts]
    out = np.zeros(BINS, np.uint64)
    out[filled] = shingles[firsts]
    if len(filled) < BINS:
        empty = np.ones(BINS, bool)
        empty[filled] = False
        empty = np.flatnonzero(empty)
        out[empty] = out[filled[_BORROW[np.ix_(empty, filled)].argmin(1)]]
    return out


def _buckets(words: int):
    bands = np.arange(BINS // ROWS, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for piece in pieces(batch.column(1)):
                for shingles in shingle_sets(piece, words):
                    if not len(shingles):
                        rows.append((0, None, None, None))
                        continue
                    own = signature(shingles)
                    buckets = mix((own.reshape(-1, ROWS) * _ROW_WEIGHTS).sum(1) + bands)
                    both = shingles.sum(), mix(shingles).sum()
                    rows.append((len(shingles), *(int(x.astype(np.int64)) for x in both), buckets.view(np.int64)))
            names = ["n_shingles", "set_a", "set_b", "buckets"]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
            columns = [pa.array(list(c), k) for c, k in zip(zip(*rows), kinds)] or [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *names])
    return run


def _full_sets(words: int, marks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(marked(marks, batch.column(0).to_numpy(zero_copy_only=False))))
            for piece in pieces(batch.column(1)):
                sets = [s.view(np.int64) for s in shingle_sets(piece, words)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, len(sets)), pa.array(sets, pa.list_(pa.int64()))],
                    ["id", "shingles"])
    return run


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b and more) with the shingles x of a and y of b."""
    return (pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
            .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    shared = F.size(F.array_intersect("x", "y"))
    return stage_table(
        _with_sets(pairs, sets).where(shared * (100 + percent) >= (F.size("x") + F.size("y")) * percent)
        .select("a", "b"), "near-links")


def _missed_pairs(spokes: DataFrame, parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of members of one star that may be linked although their components differ.

    With ``d`` differences from the centre and ``n`` shingles each, two sets
    are linked if they share at least
    (d_a + d_b - (n_a + n_b) * (100 - percent) / (100 + percent)) / 2 differences.
    Differences are ordered from rare to frequent, those of one component
    only first. ``left`` counts the ones from a place on; at the first common one,
    enough must be left on both sides. No pair above the threshold is lost.
    """
    near, far = 100 + percent, 100 - percent
    part = parts.select(F.col("node").alias("b"), F.col("component").alias("part"))
    main = parts.select(F.col("node").alias("a"), F.col("component").alias("main"))
    spokes = spokes.join(part, "b", "left").join(main, "a", "left").select(
        "a", "b", F.coalesce("part", "b").alias("part"), F.coalesce("main", "a").alias("main"))
    torn = spokes.where("part <> main").select("a").distinct()
    differences = stage_table(_with_sets(spokes.join(torn, "a", "left_semi"), sets).select(
        F.col("a").alias("centre"), F.col("b").alias("node"), "part", (F.col("part") != F.col("main")).alias("apart"),
        F.size("y").cast("long").alias("n"), F.size("x").cast("long").alias("n_centre"),
        F.concat(F.array_except("x", "y"), F.array_except("y", "x")).alias("differences")), "differences")
    each = differences.select("centre", "node", "part", "apart", "n", "n_centre", F.size("differences").cast("long").alias("d"),
                              F.explode("differences").alias("difference"))
    common = each.groupBy("centre", "difference").agg(
        F.count("*").alias("members"), F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    order = Window.partitionBy("centre", "node").orderBy(F.desc("members"), F.desc("difference"))
    places = stage_table(
        each.join(common.drop("low", "high"), ["centre", "difference"]).withColumn("left", F.row_number().over(order))
        .where(F.col("left") * percent >= F.col("d") * percent - F.col("n") * far), "difference-places")
    # One of the two is apart from the centre, which alone makes the other share over half of its differences.
    others = places.where(2 * near * F.col("left") > near * F.col("d") + far * (F.col("n_centre") - F.col("n"))).select(
        "centre", "difference", F.col("node").alias("b"), F.col("part").alias("part_b"), F.col("n").alias("n_b"),
        F.col("d").alias("d_b"), F.col("left").alias("left_b"))
    return stage_table(
        places.where("apart").join(others, ["centre", "difference"]).where(
            (F.col("part") != F.col("part_b"))
            & (F.least("n", "n_b") * 100 >= F.greatest("n", "n_b") * percent)
            & (2 * near * F.least("left", "left_b") >= near * (F.col("d") + F.col("d_b")) - far * (F.col("n") + F.col("n_b"))))
        .select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct(), "near-pairs")


def classes(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_shingles, component) of every document.

    Documents are linked if their sets share at least ``percent`` percent of
    their union; a component is named by its smallest id.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    found = stage_table(texts.mapInArrow(
        _buckets(words), "id long, n_shingles long, set_a long, set_b long, buckets array<long>"), "set-buckets")
    same_set = found.where("n_shingles > 0 and id is not null").groupBy("set_a", "set_b", "n_shingles").agg(
        F.min("id").alias("node"))
    nodes = found.join(same_set, ["set_a", "set_b", "n_shingles"]).where("id = node")
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("b"), F.count("*").alias("size"))
    members = stage_table(members.join(shared.where("a < b").select("bucket", "size"), "bucket").distinct(), "buckets")
    # What copies were made from is in more and larger buckets than any copy: it makes the best centre.
    company = members.groupBy("node").agg(F.sum("size").alias("company"))
    centres = stage_table(members.join(company, "node").groupBy("bucket").agg(
        F.max(F.struct("company", (-F.col("node")).alias("minus"))).alias("top")).select(
        "bucket", (-F.col("top")["minus"]).alias("centre")), "centres")
    spokes = stage_table(members.join(centres, "bucket").where("node <> centre").select(
        F.col("centre").alias("a"), F.col("node").alias("b")).distinct(), "spokes")
    marks = bitmap(spokes.select("a").union(spokes.select("b")))
    sets = stage_table(texts.where("id is not null").mapInArrow(
        _full_sets(words, marks), "id long, shingles array<long>"), "shingle-sets")
    parts = components(_confirmed(spokes, sets, percent))
    more = _missed_pairs(spokes, parts, sets, percent)
    if not more.isEmpty():
        known = parts.select(F.col("component").alias("a"), F.col("node").alias("b"))
        parts = components(known.union(_confirmed(more, sets, percent)))

    return (found.drop("buckets")
            .join(same_set, ["set_a", "set_b", "n_shingles"], "left").join(parts, "node", "left")
            .select("id", "n_shingles", F.coalesce("component", "node", "id").alias("component")))


def keep_one(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only the document of smallest id from each group of near copies."""
    found = classes(docs, words, percent, key, text)
    extra = found.where("id <> component").select(F.col("id").alias(key)).distinct()
    return docs.join(extra, key, "left_anti")


def near_copy_classes(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies of each document, by shared runs of two words."""
    found = classes(spark.read.parquet(f"{base}/documents.parquet"), words=2)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                        F.col("id").eqNullSafe(F.col("component")).alias("kept"))
