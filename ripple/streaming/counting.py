"""Streams that follow a key's records in arrival order: count windows, running totals, last values.

What a key needs from its past is small: how many records it had, its last
few, or its total. Each batch takes this over from the batch before, numbers its own
records from there, and leaves it for the next one. Records are numbered with the
chunked scan, so a key with most of the records is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.functions.parse import parse_income
from ripple.operators.ordered import Running, running
from ripple.session import new_work_dir
from ripple.streaming.jobs import source
from ripple.streaming.runner import for_each_batch
from ripple.streaming.state import Carried, read_batches, write_batch

RECORD = "seq bigint, money double, rn bigint"


def continue_numbering(rows: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """``known`` records with their number ``rn``, and ``rows`` numbered from there per key.

    ``fresh`` marks the new ones, ``from_end`` counts back from a key's last record (0).
    """
    columns = [*keys, "seq", "money"]
    both = known.select(*columns, "rn", F.lit(0).alias("fresh")).unionByName(
        rows.select(*columns, F.lit(None).cast("bigint").alias("rn"), F.lit(1).alias("fresh")))
    scanned = running(both, keys, ["seq"], [Running("_before", "max", "rn"), Running("_new", "sum", "fresh"),
                                            Running("_place", "count")], key_count="_all")
    number = F.coalesce("rn", F.coalesce("_before", F.lit(0)) + F.col("_new"))
    return scanned.select(*columns, number.alias("rn"), "fresh", (F.col("_all") - F.col("_place")).alias("from_end"))


def closed_windows(numbered: DataFrame, keys: list[str], size: int, slide: int) -> DataFrame:
    """Windows that a new record closes: at every ``slide``-th one, over the last ``size``.

    A record is sent to the windows that hold it, so no key is gathered in one task.
    """
    points = F.filter(F.sequence("rn", F.col("rn") + size - 1), lambda r: r % slide == 0)
    fanned = numbered.select(*keys, "seq", "money", "rn", "fresh", F.explode(points).alias("closes"))
    windows = fanned.groupBy(*keys, "closes").agg(
        F.max(F.struct("rn", "seq", "fresh")).alias("_last"), F.count(F.lit(1)).cast("int").alias("n"), F.sum("money").alias("money"))
    return windows.where("_last.rn = closes and _last.fresh = 1").select(
        *keys, F.col("_last.seq").alias("last_seq"), "n", "money")


def run_income_count_windows(spark: SparkSession, base: str, work: str | None = None, folder: str | None = None,
                             size: int = 3, slide: int = 2, period: str = "10 seconds") -> DataFrame:
    """Store income per run of ``size`` lines, per sliding run, and per run that ends with its ``period``.

    Runs within a period of arrival time keep their last lines for as long as the
    stream lives, since lines may arrive out of their times' order. A batch reads only the
    periods that it has lines for. Runs that are still short when the result is read
    are those that their period's end cuts off.
    """
    work = work or new_work_dir(spark, "income_count_windows")
    stores = Carried(f"{work}/stores", f"store_id int, {RECORD}")
    periods = f"store_id int, period timestamp, {RECORD}"
    keep = max(size - 1, 1)

    def newest(session: SparkSession, before: int | None) -> DataFrame | None:
        """The last lines of each store and period, as the last batch that had lines for it left them."""
        known = read_batches(session, f"{work}/periods", periods, before=before)
        if known is None:
            return None
        last = known.groupBy("store_id", "period").agg(F.max("batch_id").alias("batch_id"))
        return known.join(last, ["store_id", "period", "batch_id"]).drop("batch_id")

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        lines = parse_income(batch).select("seq", "store_id", "money", F.window("received_at", period).start.alias("period")).persist()
        by_store = continue_numbering(lines, stores.before(session, batch_id), ["store_id"]).persist()
        first = lines.agg(F.min("period")).first()[0]
        known = newest(session, batch_id)
        if known is None or first is None:
            known = session.createDataFrame([], periods)
        else:
            touched = lines.select("store_id", "period").distinct()
            known = known.where(F.col("period") >= F.lit(first)).join(touched, ["store_id", "period"], "left_semi")
        by_period = continue_numbering(lines, known, ["store_id", "period"]).persist()
        parts = [closed_windows(numbered, keys, size, step_size).select(F.lit(kind).alias("kind"), "last_seq", "store_id", "n", "money")
                 for kind, numbered, keys, step_size in (("tumbling", by_store, ["store_id"], size),
                                                         ("sliding", by_store, ["store_id"], slide),
                                                         ("timed", by_period, ["store_id", "period"], size))]
        write_batch(parts[0].unionByName(parts[1]).unionByName(parts[2]), f"{work}/windows", batch_id)
        write_batch(by_period.where(F.col("from_end") < keep).select("store_id", "period", "seq", "money", "rn"),
                    f"{work}/periods", batch_id)
        stores.leave(by_store.where(F.col("from_end") < keep).select("store_id", "seq", "money", "rn"), batch_id)
        for frame in (by_store, by_period, lines):
            frame.unpersist()

    for_each_batch(source(spark, base, "income_lines", folder), step, f"{work}/checkpoint")
    shape = "kind string, last_seq bigint, store_id int, n int, money double"
    closed = read_batches(spark, f"{work}/windows", shape)
    if closed is None:
        return spark.createDataFrame([], shape)
    tails = newest(spark, None)
    total = tails.groupBy("store_id", "period").agg(F.max("rn").alias("total"))
    short = tails.join(total, ["store_id", "period"]).where(f"rn > total - total % {size}").groupBy("store_id", "period").agg(
        F.max("seq").alias("last_seq"), F.count(F.lit(1)).cast("int").alias("n"), F.sum("money").alias("money"))
    return closed.drop("batch_id").unionByName(short.select(F.lit("timed").alias("kind"), "last_seq", "store_id", "n", "money"))


def run_running_totals(spark: SparkSession, base: str, work: str | None = None, folder: str | None = None) -> DataFrame:
    """Each key's running total after every record of the ``id,value`` stream."""
    from ripple.plans.kv import kept_kv

    work = work or new_work_dir(spark, "kv_running_totals")
    totals = Carried(f"{work}/totals", "id bigint, known bigint")
    shape = "seq bigint, id bigint, value int, total bigint"

    def step(batch: DataFrame, batch_id: int) -> None:
        records = kept_kv(batch).select("seq", "id", "value").persist()
        known = totals.before(batch.sparkSession, batch_id)
        scanned = running(records, ["id"], ["seq"], [Running("_sum", "sum", "value")]).join(known, "id", "left")
        write_batch(scanned.select("seq", "id", "value", (F.coalesce("known", F.lit(0)) + F.col("_sum")).alias("total")),
                    f"{work}/out", batch_id)
        own = records.groupBy("id").agg(F.sum("value").alias("known"))
        totals.leave(known.unionByName(own).groupBy("id").agg(F.sum("known").alias("known")), batch_id)
        records.unpersist()

    for_each_batch(source(spark, base, "kv_lines", folder), step, f"{work}/checkpoint")
    out = read_batches(spark, f"{work}/out", shape)
    return spark.createDataFrame([], shape) if out is None else out.drop("batch_id")


def _run_with_last_record(spark: SparkSession, base: str, work: str, folder: str | None, order: list[str],
                          scan: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``scan``, which compares each ``id,value`` record with its key's last one, across batches."""
    from ripple.plans.kv import kept_kv

    record = ["seq", "id", "value", "received_at"]
    last = Carried(f"{work}/last", "seq bigint, id bigint, value int, received_at timestamp")

    def step(batch: DataFrame, batch_id: int) -> None:
        known = last.before(batch.sparkSession, batch_id)
        both = known.unionByName(kept_kv(batch).select(*record)).persist()
        write_batch(scan(both).join(known.select("seq"), "seq", "left_anti"), f"{work}/out", batch_id)
        newest = both.groupBy("id").agg(F.max_by(F.struct(*record), F.struct(*order)).alias("_last"))
        last.leave(newest.select("_last.*"), batch_id)
        both.unpersist()

    for_each_batch(source(spark, base, "kv_lines", folder), step, f"{work}/checkpoint")
    shape = scan(spark.createDataFrame([], last.schema)).schema
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in shape)
    out = read_batches(spark, f"{work}/out", kinds)
    return spark.createDataFrame([], shape) if out is None else out.select(*shape.names)


def run_value_jumps(spark: SparkSession, base: str, work: str | None = None, folder: str | None = None,
                    threshold: int = 10) -> DataFrame:
    """Value jumps over ``threshold`` from the ``id,value`` stream."""
    from ripple.plans.kv import value_jumps

    return _run_with_last_record(spark, base, work or new_work_dir(spark, "kv_value_jumps"), folder, ["seq"],
                                 lambda records: value_jumps(records, threshold))


def run_ttl_reads(spark: SparkSession, base: str, work: str | None = None, folder: str | None = None,
                  ttl_ms: int = 1_000) -> DataFrame:
    """Reads of each key's last value under a time-to-live, from the ``id,value`` stream, on the arrival clock."""
    from ripple.plans.kv import ttl_reads

    return _run_with_last_record(spark, base, work or new_work_dir(spark, "kv_ttl_reads"), folder, ["received_at", "seq"],
                                 lambda records: ttl_reads(records, ttl_ms))
