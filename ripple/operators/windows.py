"""Time windows, session windows and count windows.

Time windows group by ``F.window`` on a timestamp column, so the same
function works on a batch table and on a stream with a watermark. The
aggregation is partial on the map side, so a hot key costs nothing extra.

Count windows and sessions depend on row order within a key. They use
``ordered.running`` to number rows or find gaps, which splits hot keys into
chunks, and then group by a derived window id, which spreads evenly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripple.operators.ordered import Running, running
from ripple.session import ship_library, stage_table


def time_window_agg(df: DataFrame, keys: list[str], ts: str | Column, size: str,
                    aggs: list[Column], slide: str | None = None) -> DataFrame:
    """Aggregate per key and epoch-aligned time window ``[start, end)``.

    ``slide`` makes the windows overlap (a row falls into ``size / slide``
    windows). Returns ``keys``, ``window_start``, ``window_end`` and ``aggs``.
    """
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    win = F.window(ts_col, size, slide) if slide else F.window(ts_col, size)
    grouped = df.groupBy(*keys, win.alias("_w")).agg(*aggs)
    agg_names = [c for c in grouped.columns if c not in (*keys, "_w")]
    return grouped.select(*keys, F.col("_w.start").alias("window_start"),
                          F.col("_w.end").alias("window_end"), *agg_names)


def session_sums(df: DataFrame, keys: list[str], time_ms: str, gap_ms: int, sums: dict[str, Column],
                 rows_per_chunk: int | None = None) -> DataFrame:
    """Sums per key and event-time session: a new one starts after a gap over ``gap_ms``.

    Rows exactly ``gap_ms`` apart share a session, as do equal times. So do all
    rows within one slot of the clock that is no longer than the gap; they are added up
    first, and only the slots are put in order.

    Returns ``keys``, ``session_start`` (earliest time), ``session_end``
    (latest time plus the gap) and ``sums`` by name.
    """
    slot = F.col(time_ms) - F.pmod(F.col(time_ms), F.lit(gap_ms + 1))
    slots = stage_table(df.groupBy(*keys, slot.alias("_slot")).agg(
        F.min(time_ms).alias("_first"), F.max(time_ms).alias("_last"),
        *[F.sum(value).alias(name) for name, value in sums.items()]).drop("_slot"), "session_slots")
    prev = running(slots, keys, ["_first"], [Running("_prev", "last", "_last", False)], rows_per_chunk=rows_per_chunk)
    starts = F.col("_prev").isNull() | (F.col("_first") - F.col("_prev") > gap_ms)
    numbered = running(prev.withColumn("_starts", starts.cast("int")).drop("_prev"), keys, ["_first"],
                       [Running("_session", "sum", "_starts")], rows_per_chunk=rows_per_chunk)
    grouped = numbered.groupBy(*keys, "_session").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), *[F.sum(name).alias(name) for name in sums])
    return grouped.select(
        *keys, F.timestamp_millis("_first").alias("session_start"),
        F.timestamp_millis(F.col("_last") + F.lit(gap_ms)).alias("session_end"), *sums)


def number_rows(df: DataFrame, keys: list[str], order: list[str], out: str = "rn",
                key_count: str | None = None,
                rows_per_chunk: int | None = None) -> DataFrame:
    """1-based row number per key in ``order``; optionally the key's row count."""
    return running(df, keys, order, [Running(out, "count")], rows_per_chunk=rows_per_chunk,
                   key_count=key_count)


def tumbling_count_window(df: DataFrame, keys: list[str], seq: str, value: str, size: int,
                          rows_per_chunk: int | None = None) -> DataFrame:
    """Sum ``value`` over consecutive runs of ``size`` rows per key in ``seq`` order.

    A key's unfinished last run emits nothing. Returns ``keys``,
    ``window_no``, ``first_seq``, ``last_seq`` and the sum under ``value``.
    """
    numbered = number_rows(df, keys, [seq], "_rn", rows_per_chunk=rows_per_chunk)
    grouped = (numbered.withColumn("window_no", F.floor((F.col("_rn") - 1) / size) + 1)
               .groupBy(*keys, "window_no")
               .agg(F.count(F.lit(1)).alias("_n"), F.min(seq).alias("first_seq"),
                    F.max(seq).alias("last_seq"), F.sum(value).alias(value)))
    return (grouped.where(F.col("_n") == size)
            .select(*keys, F.col("window_no").cast("bigint"), "first_seq", "last_seq", value))


def sliding_count_window(df: DataFrame, keys: list[str], seq: str, value: str,
                         size: int, slide: int,
                         rows_per_chunk: int | None = None) -> DataFrame:
    """At every ``slide``-th row of a key, sum that key's last ``size`` rows.

    The first windows may be short and are still emitted. Each row is sent to
    the (at most ``size``) emission points that include it, and emissions are
    grouped by ``(key, r)``, so no key is gathered into one task. Returns
    ``keys``, ``r``, ``last_seq``, ``n`` and the sum under ``value``.
    """
    numbered = number_rows(df, keys, [seq], "_rn", rows_per_chunk=rows_per_chunk)
    targets = F.sequence(F.col("_rn"), F.col("_rn") + F.lit(size - 1))
    fanned = (numbered.withColumn("r", F.explode(F.filter(targets, lambda t: t % slide == 0))))
    grouped = fanned.groupBy(*keys, "r").agg(
        F.max("_rn").alias("_top"), F.max_by(seq, "_rn").alias("last_seq"),
        F.count(F.lit(1)).cast("int").alias("n"), F.sum(value).alias(value))
    return (grouped.where(F.col("_top") == F.col("r"))
            .select(*keys, "r", "last_seq", "n", value))


def count_or_timeout_panes(df: DataFrame, keys: list[str], seq: str, max_count: int,
                           rows_per_chunk: int | None = None) -> DataFrame:
    """Cut each key's rows (``seq`` order) into panes of ``max_count``.

    A full pane fired on ``count``; a short last pane fired when its window
    ended (``timeout``). ``keys`` normally include the window. Adds ``pane``
    and ``reason``.
    """
    numbered = number_rows(df, keys, [seq], "_rn", key_count="_total",
                           rows_per_chunk=rows_per_chunk)
    pane = (F.floor((F.col("_rn") - 1) / max_count) + 1).cast("int")
    full = pane * max_count <= F.col("_total")
    return (numbered.withColumn("pane", pane)
            .withColumn("reason", F.when(full, F.lit("count")).otherwise(F.lit("timeout")))
            .drop("_rn", "_total"))


def window_apply(df: DataFrame, keys: list[str], fn: Callable, schema: str,
                 partitions: int | None = None, whole_windows: bool = False) -> DataFrame:
    """Give a user function complete windows of records; it returns output rows.

    ``keys`` identify a window (for example a key and a window start).
    Rows are hash-partitioned by the window, sorted within each partition
    and streamed through Python in Arrow batches; a window is handed over
    only once all its rows are read, so a hot key's many windows spread over
    tasks and no task holds more than a batch plus one window. By default
    ``fn(key, records)`` sees one window and returns a dict (one row) or a
    list of dicts matching ``schema``. With ``whole_windows`` it receives a
    frame of several complete windows at once and returns a frame, which
    lets it use vectorised pandas operations.
    """
    ship_library(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartition(n, *keys).sortWithinPartitions(*keys)
    columns = [f.strip().split(" ")[0] for f in schema.split(",")]

    def emit(pdf: pd.DataFrame) -> list[dict]:
        rows: list[dict] = []
        for key, group in pdf.groupby(keys, sort=False, dropna=False):
            key = key if isinstance(key, tuple) else (key,)
            key = tuple(None if isinstance(v, float) and v != v else v for v in key)
            out = fn(key, group)
            rows.extend(out if isinstance(out, list) else [out])
        return rows

    def out(pdf: pd.DataFrame) -> pd.DataFrame:
        if whole_windows:
            return fn(pdf)[columns]
        return pd.DataFrame(emit(pdf), columns=columns)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # the pieces of the window that is still being read
        for pdf in batches:
            if pdf.empty:
                continue
            codes = pdf.groupby(keys, sort=False, dropna=False).ngroup()
            if held and held[0][keys].iloc[:1].reset_index(drop=True).equals(pdf[keys].iloc[:1].reset_index(drop=True)):
                held.append(pdf[codes == 0])
                pdf, codes = pdf[codes > 0], codes[codes > 0]
                if pdf.empty:
                    continue
            last = codes == codes.iloc[-1]
            done = pd.concat([*held, pdf[~last]], ignore_index=True)
            held = [pdf[last]]
            if len(done):
                yield out(done)
        if held:
            yield out(pd.concat(held, ignore_index=True))

    return ordered.mapInPandas(run, schema)
