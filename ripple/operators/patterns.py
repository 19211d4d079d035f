"""Event-pattern matching over ordered rows, built from running scans.

A pattern here is a start event, a middle stage and an end stage, each a
predicate on one event. No predicate refers to another stage, so every
predicate is a boolean column. The positional relations become scans:

* "the very next event" is the first row after, from a backward scan;
* "the first later event matching p" is the latest ``when(p, row)`` seen by a
  backward scan, excluding the current row;
* "the k-th matching event after x" is a lookup of the matching rows by
  their running rank, an equi-join on ``(key, rank)``.

All scans go through ``ordered.running``, so a hot key is split into chunks,
and every join is on a unique or near-unique key, so nothing is gathered
per key. Matches may overlap and share events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripple.operators.ordered import Running, running
from ripple.session import stage_table

_MAX_LONG = 9223372036854775807


def next_row_and_matching(df: DataFrame, keys: list[str], order: list[str],
                          next_fields: list[str], next_out: str, cond: Column,
                          match_fields: list[str], match_out: str) -> DataFrame:
    """Add the row right after (``next_out``) and the first later row satisfying ``cond``.

    Both come from one backward scan.
    """
    flagged = (df.withColumn("_row", F.struct(*next_fields))
               .withColumn("_hit", F.when(F.coalesce(cond, F.lit(False)),
                                          F.struct(*match_fields))))
    scanned = running(flagged, keys, order, [Running(next_out, "last", "_row", False),
                                             Running(match_out, "last", "_hit", False)],
                      descending=True)
    return scanned.drop("_row", "_hit")


def matching_rank(df: DataFrame, keys: list[str], order: list[str], cond: Column,
                  out: str) -> DataFrame:
    """Add ``out``: running count of rows satisfying ``cond`` up to this row."""
    flagged = df.withColumn("_q", F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0))
    return running(flagged, keys, order, [Running(out, "sum", "_q")]).drop("_q")


def count_before_bound(rows: DataFrame, probes: DataFrame, keys: list[str], time_col: str,
                       tie_col: str, cond_col: str, out: str) -> DataFrame:
    """For each probe ``(keys, time_col, probe_id)``: rows with ``cond_col`` and time <= probe time.

    Probes are merged into the ordered rows with a tie value after every real
    row, so one running count answers all range counts without a range join.
    Returns ``probe_id`` and ``out``.
    """
    base = rows.select(*keys, time_col, tie_col, F.col(cond_col).cast("int").alias("_c"),
                       F.lit(None).cast("bigint").alias("probe_id"))
    marks = probes.select(*keys, time_col, F.lit(_MAX_LONG).cast(rows.schema[tie_col].dataType)
                          .alias(tie_col), F.lit(0).alias("_c"), "probe_id")
    counted = running(base.unionByName(marks), keys, [time_col, tie_col, "probe_id"],
                      [Running(out, "sum", "_c")])
    return counted.where(F.col("probe_id").isNotNull()).select("probe_id", out)


def next_then_followed_by(df: DataFrame, keys: list[str], order: list[str], id_col: str,
                          start: Column, middle: Column, end: Column) -> DataFrame:
    """Matches of: ``start``; the very next row satisfying ``middle``; the first later ``end``.

    Each start yields at most one match. Returns ``keys``, ``start_id``,
    ``middle_id``, ``end_id``.
    """
    base = (df.withColumn("_is_mid", F.coalesce(middle, F.lit(False)))
            .withColumn("_is_start", F.coalesce(start, F.lit(False))))
    scanned = next_row_and_matching(base, keys, order, [id_col, "_is_mid"], "_nx",
                                    end, [id_col], "_end_after")
    starts = scanned.where(F.col("_is_start") & F.col("_nx._is_mid")).select(
        *keys, F.col(id_col).alias("start_id"), F.col(f"_nx.{id_col}").alias("middle_id"))
    ends = scanned.select(F.col(id_col).alias("_mid"), F.col(f"_end_after.{id_col}").alias("end_id"))
    return (starts.join(ends, starts["middle_id"] == ends["_mid"])
            .where(F.col("end_id").isNotNull())
            .select(*keys, "start_id", "middle_id", "end_id"))


def one_or_more_within(df: DataFrame, keys: list[str], time_col: str, id_col: str,
                       start: Column, middle: Column, end: Column,
                       within_ms: int | None, max_repeat: int | None = None,
                       order: list[str] | None = None) -> DataFrame:
    """Matches of: ``start``; one or more ``middle`` rows; then ``end``; within a bound.

    Rows are ordered by ``order`` (default ``(time_col, id_col)``). The first
    middle row is the row right after the start; later ones are the next
    middle rows, skipping others; the end is the first ``end`` row after the
    last middle row (it may itself be a middle row). With ``within_ms`` the
    end must come less than ``within_ms`` after the start; every number of
    repetitions that satisfies the bounds gives its own match.
    ``max_repeat`` caps the repetitions; one of the two bounds is required,
    which keeps the candidates of each start finite.
    Returns ``keys``, ``start_id``, ``middle_ids``, ``end_id``, ``k``.
    """
    if within_ms is None and max_repeat is None:
        raise ValueError("one-or-more needs a time bound or a repetition cap")
    order = order or [time_col, id_col]
    base = (df.withColumn("_is_mid", F.coalesce(middle, F.lit(False)))
            .withColumn("_is_start", F.coalesce(start, F.lit(False))))
    base = matching_rank(base, keys, order, F.col("_is_mid"), "_qrn")
    base = next_row_and_matching(base, keys, order, [id_col, "_is_mid", "_qrn"], "_nx",
                                 end, [id_col, time_col], "_end_after")
    base = stage_table(base, "pattern_scan")

    starts = base.where(F.col("_is_start") & F.coalesce(F.col("_nx._is_mid"), F.lit(False))).select(
        *keys, F.col(id_col).alias("start_id"), F.col(time_col).alias("_s_time"),
        F.col("_nx._qrn").alias("_j1"))
    last = None
    if within_ms is not None:
        # The last candidate repetition is the last middle row before the bound.
        probes = starts.select(*keys, (F.col("_s_time") + F.lit(within_ms - 1)).alias(time_col),
                               F.col("start_id").alias("probe_id"))
        bounds = count_before_bound(base, probes, keys, time_col, id_col, "_is_mid", "_jmax")
        starts = starts.join(bounds, starts["start_id"] == bounds["probe_id"]).drop("probe_id")
        last = F.col("_jmax")
    if max_repeat is not None:
        cap = F.col("_j1") + F.lit(max_repeat - 1)
        last = cap if last is None else F.least(last, cap)
    cands = starts.where(last >= F.col("_j1")).select(
        *keys, "start_id", "_s_time", "_j1",
        F.explode(F.sequence(F.col("_j1"), last)).alias("_qrn"))
    mids = base.where(F.col("_is_mid")).select(
        *keys, "_qrn", F.col(id_col).alias("_mid_id"),
        F.col(f"_end_after.{id_col}").alias("_end_id"),
        F.col(f"_end_after.{time_col}").alias("_end_time"))
    joined = cands.join(mids, [*keys, "_qrn"])
    joined = joined.withColumn("_k", F.col("_qrn") - F.col("_j1") + 1)
    valid = F.col("_end_id").isNotNull()
    if within_ms is not None:
        valid = valid & (F.col("_end_time") - F.col("_s_time") < within_ms)
    per_start = joined.groupBy(*keys, "start_id").agg(
        F.array_sort(F.collect_list(F.struct("_k", "_mid_id", "_end_id",
                                             valid.alias("_ok")))).alias("_reps"))
    exploded = per_start.select(*keys, "start_id", "_reps",
                                F.posexplode("_reps").alias("_p", "_r"))
    return exploded.where(F.col("_r._ok")).select(
        *keys, "start_id",
        F.transform(F.slice(F.col("_reps"), 1, F.col("_p") + 1),
                    lambda r: r["_mid_id"]).alias("middle_ids"),
        F.col("_r._end_id").alias("end_id"), F.col("_r._k").cast("int").alias("k"))


def times_greedy(df: DataFrame, keys: list[str], order: list[str], time_col: str, id_col: str,
                 start: Column, middle: Column, end: Column, max_repeat: int) -> DataFrame:
    """Matches of ``start``, 1 to ``max_repeat`` greedy ``middle`` rows, then ``end``.

    Per start, the longest repetition that is followed by an end row wins,
    so each start yields at most one match.
    """
    all_k = one_or_more_within(df, keys, time_col, id_col, start, middle, end,
                               None, max_repeat, order=order)
    best = all_k.groupBy(*keys, "start_id").agg(
        F.max_by(F.struct("middle_ids", "end_id"), "k").alias("_b"))
    return best.select(*keys, "start_id", F.col("_b.middle_ids").alias("middle_ids"),
                       F.col("_b.end_id").alias("end_id"))
