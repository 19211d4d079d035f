"""Daily per-user totals over the ``events`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.functions.sums import exact_part, rest_part, whole
from ripple.operators.windows import time_window_agg
from ripple.sources.tables import read_table


def daily_user_over_threshold(spark: SparkSession, base: str,
                              threshold: float = 50.0) -> DataFrame:
    """Users whose event values total more than ``threshold`` in a UTC day.

    ``ts`` is a wall-clock time read as UTC. Values are summed exactly, so the
    strict comparison with the threshold does not depend on the order in which
    partial sums are added.
    """
    events = (read_table(spark, base, "events")
              .where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
              .select("user_id", F.col("ts").cast("timestamp").alias("ts"),
                      exact_part(F.col("value")).alias("exact"), rest_part(F.col("value")).alias("rest")))
    daily = time_window_agg(events, ["user_id"], "ts", "1 day",
                            [whole(F.sum("exact"), F.sum("rest")).alias("total"), F.count(F.lit(1)).alias("n")])
    return daily.where(F.col("total") > F.lit(threshold))


DAILY_USER_OVER_THRESHOLD_SQL = """
SELECT user_id, make_timestamp(d * 1000) AS window_start,
       make_timestamp((d + 86400000) * 1000) AS window_end,
       CAST(sum(CAST(value AS DECIMAL(38,10))) AS DOUBLE) AS total, count(*) AS n
FROM (SELECT user_id, value,
             epoch_ms(ts) - (((epoch_ms(ts) % 86400000) + 86400000) % 86400000) AS d
      FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
GROUP BY user_id, d
HAVING sum(CAST(value AS DECIMAL(38,10))) > 50
"""
