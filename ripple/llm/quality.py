"""Quality classifier by importance resampling: keep text that resembles labelled good text.

Two generative models are counts of n-grams, told apart by 64-bit hashes: one of
the whole corpus (raw), one of its labelled good documents (target). The n-grams are words
and punctuation runs (tokens), the first five bytes of each, which catch
inflected forms, and pairs of neighbouring tokens, which catch good words in
an order that good text avoids. A document's log weight adds up the log ratios of target to raw
probability. Ratios above ``-MARGIN`` count as zero: a document is not better
for using common words, but it is worse for each n-gram that good text avoids.
The sum is scaled by the root of the number of n-grams, so that long texts are
not worse for their length. One more occurrence is added to both the found and
the expected count in good text, whatever the size of the corpus: an n-gram
says the more, the more often good text should have had it.

The sample is drawn without replacement by Gumbel top-k: each document's log
weight, divided by ``temperature``, gets Gumbel noise drawn from its id, and
the k largest stay. By default k is the number of documents above the gap
between labelled good and labelled bad ones, so the sample keeps good text and
leaves out the rest. Where the two overlap, the cut-off errs on as few labelled
documents as possible.

Null and empty texts have weight 0 and are kept like good ones. Labels that
are null count as neither good nor bad. Without labelled good documents all weights are 0.
Repeated rows are weighed alike. Extra columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.llm.batches import Piece, pieces
from ripple.llm.rolling import BYTE_VALUES, SpanHash, mix
from ripple.session import ship_library, stage_table

MARGIN = 1.5
BEGINNING = 5
PAIR = np.uint64(0x9E3779B97F4A7C15)  # an odd number that tells a pair's first token from its second
#: Labelled good documents that the target model is made from, at most.
TARGET_DOCUMENTS = 50_000
# N-grams that a task counts at once.
COUNTED_TOGETHER = 1 << 20
# Distinct n-grams that a task adds up before they go to the shuffle.
KEPT_TOGETHER = 1 << 22
# Text for each range of hashes that one task adds up; about half as many n-grams come from it.
RANGE_BYTES = 4 << 20
# Leading bits of a hash that tell at once that most n-grams have no ratio.
SLOT_BITS = 22

_KIND = np.full(256, 2, np.uint8)  # 0 space, 1 letters and digits, 2 punctuation
_KIND[[32, *range(9, 14)]] = 0
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def ngrams(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all n-grams of a piece (three per token), and where each text's begin."""
    kinds = _KIND[piece.data]
    breaks = np.ones(len(kinds) + 1, bool)
    breaks[1:-1] = kinds[1:] != kinds[:-1]
    breaks[piece.offsets] = True
    edges = np.flatnonzero(breaks)
    starts, stops = edges[:-1], edges[1:]
    solid = kinds[starts] > 0
    starts, stops = starts[solid], stops[solid]
    spans = SpanHash(BYTE_VALUES[piece.data])
    tokens, bounds = spans.of(starts, stops), np.searchsorted(starts, piece.offsets)
    following = np.append(tokens, np.uint64(0))
    following[bounds[1:]] = 0  # a text's last token is paired with its end
    hashes = np.stack([tokens, spans.of(starts, np.minimum(starts + BEGINNING, stops)),
                       mix(tokens * PAIR + following[1:])], axis=1)
    return hashes.ravel().view(np.int64), 3 * bounds


@dataclass
class Ratios:
    """The clipped log ratios of the n-grams that count against a text; ``ngrams`` is sorted, all others have 0."""

    ngrams: np.ndarray
    values: np.ndarray

    def __post_init__(self):
        self._slots = np.zeros(1 << SLOT_BITS, bool)
        self._slots[self._slot(self.ngrams)] = True

    @staticmethod
    def _slot(ngrams: np.ndarray) -> np.ndarray:
        return (ngrams.view(np.uint64) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def of(self, ngrams: np.ndarray) -> np.ndarray:
        out = np.zeros(len(ngrams))
        likely = np.flatnonzero(self._slots[self._slot(ngrams)])
        if len(likely):
            place = np.minimum(np.searchsorted(self.ngrams, ngrams[likely]), len(self.ngrams) - 1)
            out[likely] = np.where(self.ngrams[place] == ngrams[likely], self.values[place], 0)
        return out


def _packed(values: np.ndarray) -> bytes:
    """64-bit numbers by place, first the lowest byte of all, and so on, compressed: upper bytes are mostly alike."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T), codec="zstd", asbytes=True)


def _unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    places = np.frombuffer(pa.decompress(data, 8 * size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(places.reshape(8, -1).T).reshape(-1).view(kind)


def _merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Sorted distinct n-grams with their summed counts, from parts of (n-grams, raw, target)."""
    ngram, raw, target = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(ngram)
    ngram = ngram[order]
    firsts = np.flatnonzero(np.append(True, ngram[1:] != ngram[:-1]))
    return ngram[firsts], np.add.reduceat(raw[order], firsts), np.add.reduceat(target[order], firsts)


def _add(known: list[np.ndarray], more: list[np.ndarray]) -> None:
    """Add ``more`` to ``known``, both (n-grams, raw, target) with sorted distinct n-grams.

    Columns grow one by one, so that no more than one is held twice.
    """
    place = np.searchsorted(known[0], more[0])
    old = place < len(known[0])
    old[old] = known[0][place[old]] == more[0][old]
    for k in (1, 2):
        known[k][place[old]] += more[k][old]
    for k in range(3):
        known[k] = np.insert(known[k], place[~old], more[k][~old])


def _count(good: np.ndarray, range_bits: int):
    """Sorted n-grams with their counts, one row for each range of hashes: the ranges differ in the upper bits."""
    def counted(found: list[np.ndarray], own: list[np.ndarray]) -> list[np.ndarray]:
        ngram, raw = np.unique(np.concatenate(found).view(np.uint64), return_counts=True)
        target = np.zeros_like(raw)
        chosen, n = np.unique(np.concatenate(own).view(np.uint64), return_counts=True)
        target[np.searchsorted(ngram, chosen)] = n
        return [ngram, raw, target]

    def ranges_of(ngram: np.ndarray, raw: np.ndarray, target: np.ndarray) -> pa.RecordBatch:
        ranges = ngram >> np.uint64(64 - range_bits)
        bounds = [0, *(np.flatnonzero(ranges[1:] != ranges[:-1]) + 1).tolist(), len(ngram)]
        # Distances between neighbours are smaller numbers than the hashes.
        rows = [(_packed(np.diff(ngram[low:high], prepend=np.uint64(0))), _packed(raw[low:high]), _packed(target[low:high]))
                for low, high in zip(bounds, bounds[1:])]
        columns = [pa.array([row[k] for row in rows], pa.binary()) for k in range(3)]
        return pa.RecordBatch.from_arrays([pa.array(ranges[bounds[:-1]].view(np.int64)), pa.array(np.diff(bounds)), *columns],
                                           ["range", "size", "ngram", "raw", "target"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found, own, size = counted([np.empty(0, np.int64)], [np.empty(0, np.int64)]), [], [], 0
        for batch in batches:
            chosen = np.isin(batch.column(0).to_numpy(zero_copy_only=False), good)
            for piece in pieces(batch.column(1)):
                hashes, bounds = ngrams(piece)
                found.append(hashes)
                own.append(hashes[np.repeat(chosen[piece.first:piece.last], np.diff(bounds))])
                size += len(hashes)
                if size >= COUNTED_TOGETHER:
                    _add(known, counted(found, own))
                    found, own, size = [], [], 0
                    if len(known[0]) >= KEPT_TOGETHER:
                        yield ranges_of(*known)
                        known = [column[:0].copy() for column in known]
        if size:
            _add(known, counted(found, own))
        if len(known[0]):
            yield ranges_of(*known)
    return run


def _add_up(parts: pa.Table) -> pa.Table:
    """The n-grams of one range that can have a ratio, and the counts of all its n-grams in a row without one."""
    def column(name: str, kind: type) -> list[np.ndarray]:
        return [_unpacked(part.as_py(), size, kind) for part, size in zip(parts[name], parts["size"].to_pylist())]

    ngrams = [np.cumsum(part, dtype=np.uint64) for part in column("ngram", np.uint64)]
    ngram, raw, target = _merged(list(zip(ngrams, column("raw", np.int64), column("target", np.int64))))
    # The target is a part of the corpus, so an n-gram that fails this cannot have a ratio below -MARGIN.
    able = raw + 1 > (target + 1) * np.exp(MARGIN)
    return pa.table({"ngram": pa.concat_arrays([pa.array(ngram[able].view(np.int64)), pa.nulls(1, pa.int64())]),
                     "raw": np.append(raw[able], raw.sum()), "target": np.append(target[able], target.sum())})


def log_ratios(docs: DataFrame, good: np.ndarray, key: str = "doc_id", text: str = "text") -> Ratios:
    """The log ratios by counts over all of ``docs``; ``good`` holds the target's ids."""
    docs = docs.select(F.col(key), F.col(text)).where(f"`{key}` is not null")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    range_bits = max(5, (size // RANGE_BYTES).bit_length())
    counts = stage_table(docs.mapInArrow(
        _count(good, range_bits), "range long, size long, ngram binary, raw binary, target binary").groupBy("range").applyInArrow(
        _add_up, "ngram long, raw long, target long"), "ngram-counts")
    total = counts.where("ngram is null").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).first()
    if not total["target"]:
        return Ratios(np.empty(0, np.int64), np.empty(0, np.float32))
    share = total["target"] / total["raw"]
    ratio = F.log((F.col("target") + 1) / (F.col("raw") * F.lit(share) + 1)) + MARGIN
    telling = counts.where("ngram is not null").select(
        "ngram", ratio.cast("float").alias("ratio")).where("ratio < 0").toPandas().sort_values("ngram")
    return Ratios(telling["ngram"].to_numpy(np.int64), telling["ratio"].to_numpy(np.float32))


def weigh(docs: DataFrame, ratios: Ratios, text: str = "text") -> DataFrame:
    """Each input row (``row``) with its log weight."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [np.empty(0)]
            for piece in pieces(batch.column(1)):
                hashes, bounds = ngrams(piece)
                sums = np.concatenate([[0], np.cumsum(shared.value.of(hashes))])
                weights.append(np.diff(sums[bounds]) / np.sqrt(np.diff(bounds) + 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(weights))], ["row", "log_weight"])

    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return rows.mapInArrow(run, rows.select("row", F.lit(0.0).alias("log_weight")).schema)


def kth_largest(values: DataFrame, k: int, bins: int = 2000) -> float:
    """The k-th largest value of the only column, by counting ever finer bins."""
    name = values.columns[0]
    low, high = values.agg(F.min(name), F.max(name)).first()
    while low < high:
        width = (high - low) / bins
        place = F.least(F.floor((F.col(name) - low) / width), F.lit(bins - 1))
        found = values.where(F.col(name).between(low, high)).groupBy(place.alias("bin")).agg(
            F.count("*").alias("n"), F.min(name).alias("low"), F.max(name).alias("high")).orderBy(F.desc("bin")).collect()
        for row in found:
            if k <= row["n"]:
                break
            k -= row["n"]
        low, high = row["low"], row["high"]
    return low


def cut_off(judged: DataFrame) -> float:
    """The weight that parts ``good`` rows from others with the fewest errors, halfway between its neighbours.

    Of equally good ones the lowest is taken, which keeps most. Weights are at
    most 0; those within half a percent of each other are not parted.
    """
    place = F.when(F.col("log_weight") < 0, F.floor(F.log(-F.col("log_weight")) * 200))
    found = judged.groupBy(place.alias("bin")).agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"), F.min("log_weight").alias("low"),
        F.max("log_weight").alias("high")).toPandas().sort_values("low", ascending=False)
    if not found["good"].sum():
        return 0.0
    errors = found["bad"].cumsum() + found["good"].sum() - found["good"].cumsum()
    last = len(errors) - 1 - int(np.argmin(errors.to_numpy()[::-1]))
    edges = [found["low"].iloc[last], *found["high"].iloc[last + 1:last + 2]]
    return float(np.mean(edges))


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None, temperature: float = 0.02,
             key: str = "doc_id", text: str = "text", target_documents: int = TARGET_DOCUMENTS) -> DataFrame:
    """The sampled rows of ``docs`` (``row``) with their log weight.

    ``labels`` has ``quality`` and ``toxic`` (0 or 1) for some of the keys; at
    most ``target_documents`` of those with quality and without toxicity make
    the target.
    """
    ship_library(docs.sparkSession)
    chosen = labels.where("quality = 1 and toxic = 0 and doc_id is not null").select("doc_id")
    good = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_documents).toPandas()["doc_id"].to_numpy(np.int64)
    ratios = log_ratios(docs, good, key, text)
    luck = (F.pmod(F.xxhash64(F.col(f"row.{key}"), F.lit(1)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = F.col("log_weight") / temperature - F.log(-F.log(luck))
    weighed = weigh(docs, ratios, text).withColumn("draw", drawn)
    draws = stage_table(weighed.select(F.col(f"row.{key}").alias("id"), "log_weight", "draw"), "draws")
    if k is None:
        # Null where one label is missing and the other is not bad.
        good = labels.select(F.col("doc_id").alias("id"), F.expr("quality = 1 and toxic = 0").alias("good"))
        good = good.where("good is not null").groupBy("id").agg(F.min("good").alias("good"))
        k = draws.where(F.col("log_weight") >= cut_off(draws.join(good, "id"))).count()
    if not k:
        return weighed.where("false").drop("draw")
    return weighed.where(F.col("draw") >= kth_largest(draws.select("draw"), k)).drop("draw")


def quality_sample(spark: SparkSession, base: str) -> DataFrame:
    """The documents that the quality sample keeps, with their log weights."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    kept = resample(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return kept.select("row.doc_id", "log_weight")
