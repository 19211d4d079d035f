"""Running aggregates over rows in a per-key order, safe against hot keys.

Many stream jobs depend on arrival order: running totals, the previous value
of a key, a row number for count windows, the watermark shared by all keys.
The plain form is a window ``partitionBy(key).orderBy(seq)``; it puts every
row of a key into one task, so a key holding a third of the data would run
on one core.

``running`` uses the plain form for keys of up to ``rows_per_chunk`` rows. Larger
ones are found by a count, and get the same values in two levels:

1. Their rows are dealt out by range of (key, order) into pieces of about equal
   row counts, however the order values are spread, and written to the shared work
   folder. A piece is a chunk of its key.
2. A window over ``(key, chunk)`` gives running values inside each chunk.
3. Each chunk is summarised (count, sum, max, min, last value); a running
   window over the small summary gives, for each chunk, the aggregate of all
   earlier chunks of its key, which is joined back and combined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripple.session import stage_table

DEFAULT_ROWS_PER_CHUNK = 2_000_000
# Session setting that overrides the chunk size of every running scan.
ROWS_PER_CHUNK_CONF = "ripple.scan.rowsPerChunk"
# An input of fewer bytes than this for each row of a chunk has no key to split, so it is not counted.
ROW_BYTES = 16

_CHUNK = "_chunk"
_KEY = "_key"


@dataclass(frozen=True)
class Running:
    """One running aggregate: output ``name``, ``kind`` over ``col``.

    ``kind`` is ``count`` (rows), ``sum``, ``max``, ``min`` or ``last`` (the
    latest non-null value). ``inclusive`` includes the current row; otherwise
    only rows strictly before it count.
    """

    name: str
    kind: str
    col: str | None = None
    inclusive: bool = True


def _over(agg: Running, frame) -> Column:
    """The aggregate over the rows of a window frame."""
    if agg.kind == "count":
        return F.count(F.lit(1)).over(frame)
    if agg.kind == "last":
        return F.last(agg.col, ignorenulls=True).over(frame)
    if agg.kind not in ("sum", "max", "min"):
        raise ValueError(f"unknown running aggregate {agg.kind}")
    return getattr(F, agg.kind)(agg.col).over(frame)


def _of_chunk(agg: Running, order: list[str], descending: bool) -> Column:
    """The aggregate over all rows of a chunk."""
    if agg.kind == "count":
        return F.count(F.lit(1))
    if agg.kind == "last":
        newest = F.min_by if descending else F.max_by
        return newest(agg.col, F.when(F.col(agg.col).isNotNull(), F.struct(*order)))
    return getattr(F, agg.kind)(agg.col)


def _combine(agg: Running, local: Column, prev: Column) -> Column:
    if agg.kind == "count":
        return local + F.coalesce(prev, F.lit(0))
    if agg.kind == "sum":
        return F.when(local.isNull(), prev).when(prev.isNull(), local).otherwise(local + prev)
    if agg.kind == "max":
        return F.greatest(local, prev)
    if agg.kind == "min":
        return F.least(local, prev)
    return F.coalesce(local, prev)


def rows_per_chunk_of(df: DataFrame, rows_per_chunk: int | None) -> int:
    """The chunk size to use: the argument, else the session setting, else the default."""
    if rows_per_chunk:
        return rows_per_chunk
    return int(df.sparkSession.conf.get(ROWS_PER_CHUNK_CONF, str(DEFAULT_ROWS_PER_CHUNK)))


def _ordering(order: list[str], descending: bool) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in order]


def _others(df: DataFrame, aggs: list[Running]) -> list[str]:
    return [c for c in df.columns if c.lower() not in {a.name.lower() for a in aggs}]


def _within_tasks(df: DataFrame, keys: list[str], order: list[Column], aggs: list[Running],
                  key_count: str | None) -> DataFrame:
    """The plain form: each key in one task. A result replaces a column of the same name."""
    part = Window.partitionBy(*keys)
    frames = {True: part.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow),
              False: part.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)}
    counted = [F.count(F.lit(1)).over(part).alias(key_count)] if key_count else []
    return df.select(*_others(df, aggs), *[_over(a, frames[a.inclusive]).alias(a.name) for a in aggs], *counted)


def balanced_chunks(df: DataFrame, order: list[Column], pieces: int) -> DataFrame:
    """Deal rows by ``_key`` and ``order`` into ``pieces`` of about equal size; ``_chunk`` numbers them.

    Written to the work folder, so that every reader sees the same pieces.
    """
    dealt = df.repartitionByRange(pieces, _KEY, *order).withColumn(_CHUNK, F.spark_partition_id())
    return stage_table(dealt, "running_chunks")


def _across_tasks(chunked: DataFrame, order: list[str], aggs: list[Running], descending: bool) -> DataFrame:
    """The two-level form over rows with ``_key`` and ``_chunk``."""
    inside = _within_tasks(chunked, [_KEY, _CHUNK], _ordering(order, descending), [
        Running(f"_l_{a.name}", a.kind, a.col, a.inclusive) for a in aggs], None)
    summary = chunked.groupBy(_KEY, _CHUNK).agg(*[_of_chunk(a, order, descending).alias(f"_s_{a.name}") for a in aggs])
    earlier = Window.partitionBy(_KEY).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(_KEY, _CHUNK, *[
        _over(Running("", "sum" if a.kind == "count" else a.kind, f"_s_{a.name}"), earlier).alias(f"_p_{a.name}") for a in aggs])
    joined = inside.join(prefix, [_KEY, _CHUNK])
    return joined.select(*_others(joined, aggs), *[_combine(a, F.col(f"_l_{a.name}"), F.col(f"_p_{a.name}")).alias(a.name) for a in aggs])


def running(df: DataFrame, keys: list[str], order: list[str], aggs: list[Running],
            descending: bool = False,
            rows_per_chunk: int | None = None,
            key_count: str | None = None) -> DataFrame:
    """Add the running aggregates ``aggs`` per ``keys`` in ``order``.

    The columns of ``order`` should make the order total; nulls come first.
    With ``descending`` the scan runs from the last row backwards, which turns
    "latest before" into "first after". ``keys`` may be empty for a scan
    across all rows. ``key_count`` names an optional output column holding the
    key's total row count.

    An input that is large enough to hold a hot key is counted per key first,
    which reads the key columns once more. At most one key for each
    ``rows_per_chunk`` rows can be hot, so the list of hot keys is broadcast. Their
    rows make at most ``spark.sql.shuffle.partitions`` pieces.
    """
    rows_per_chunk = rows_per_chunk_of(df, rows_per_chunk)
    ordering = _ordering(order, descending)
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if size <= rows_per_chunk * ROW_BYTES:
        return _within_tasks(df, keys, ordering, aggs, key_count)
    # Keys travel as one column: structs with the same null fields are equal.
    keyed = df.withColumn(_KEY, F.struct(*keys) if keys else F.lit(0))
    hot = stage_table(keyed.groupBy(_KEY).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > rows_per_chunk), "hot_keys")
    rows = hot.agg(F.sum("_rows")).first()[0]
    if not rows:
        return _within_tasks(df, keys, ordering, aggs, key_count)
    pieces = min(-(-rows // rows_per_chunk), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    chunked = balanced_chunks(keyed.join(F.broadcast(hot), _KEY), ordering, max(pieces, 2))
    names = [*_others(df, aggs), *[a.name for a in aggs]]
    if key_count:
        names.append(key_count)
        chunked = chunked.withColumnRenamed("_rows", key_count)
    split = _across_tasks(chunked, order, aggs, descending).select(*names)
    if not keys:
        return split
    others = keyed.join(F.broadcast(hot), _KEY, "left_anti").select(*df.columns)
    return _within_tasks(others, keys, ordering, aggs, key_count).select(*names).unionByName(split)


def shared_watermark(df: DataFrame, seq: str, time_ms: str, delay_ms: int,
                     out: str = "wm",
                     rows_per_chunk: int | None = None) -> DataFrame:
    """The watermark each row meets on arrival, shared by all keys.

    ``out`` is the largest ``time_ms`` among rows with a smaller ``seq``
    minus ``delay_ms``; null for the first row. It never falls.
    """
    scanned = running(df, [], [seq], [Running("_maxb", "max", time_ms, inclusive=False)],
                      rows_per_chunk=rows_per_chunk)
    return scanned.withColumn(out, F.col("_maxb") - F.lit(delay_ms)).drop("_maxb")


def change_log(df: DataFrame, keys: list[str], order: list[str], values: list[str],
               rows_per_chunk: int | None = None) -> DataFrame:
    """The retract stream of running sums: each update retracts the old sums, then adds the new.

    For every row (per ``keys`` in ``order``) the key's running sums of
    ``values`` change; the result has, in the columns of that name, a
    retraction of the previous sums (``is_add`` false, absent for a key's
    first row) followed by the new ones (``is_add`` true). ``change`` numbers
    the two messages 0 and 1 so the retraction sorts first.
    """
    sums = [Running(f"_{when}_{v}", "sum", v, inclusive=when == "new") for when in ("old", "new") for v in values]
    totals = running(df, keys, order, [*sums, Running("_rank", "count")], rows_per_chunk=rows_per_chunk)
    messages = F.array(*[
        F.struct(F.lit(change).alias("change"), F.lit(when == "new").alias("is_add"),
                 *[F.col(f"_{when}_{v}").alias(v) for v in values], keep.alias("_keep"))
        for change, when, keep in ((0, "old", F.col("_rank") > 1), (1, "new", F.lit(True)))])
    kept = [c for c in df.columns if c not in values]
    return totals.select(*kept, F.inline(messages)).where(F.col("_keep")).drop("_keep")
