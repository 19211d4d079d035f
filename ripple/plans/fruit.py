"""Pricing weighings against a small fruit price list.

Three lookups in the same price list: the first line with an equal name, the
first line whose name is a suffix of the weighing's name, and job-wide
parameters. Each is an equality join; the price list goes to every task when
its size in bytes allows it, and the weighings are then not shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.functions.parse import trim_ascii
from ripple.functions.time import ms_to_ts, window_start_ms
from ripple.operators.lookups import broadcast_if_small, first_per_key, last_per_key
from ripple.plans.income import INCOME_PARSED_CTE, timed_income
from ripple.sources.tables import read_table


def _prices(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "fruit_prices").where(F.col("unit_price").isNotNull())


def _weights(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "fruit_weights")


def _priced(weights: DataFrame, dim: DataFrame) -> DataFrame:
    """Add ``price`` and ``priced`` from the line of ``dim`` (one per name) with an equal name."""
    dim = dim.select(F.col("name").alias("_pname"), F.col("unit_price").alias("price"))
    joined = weights.join(broadcast_if_small(dim), weights["name"] == F.col("_pname"), "left")
    return joined.withColumn("priced", F.col("_pname").isNotNull()).drop("_pname")


def price_exact(weights: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``price`` and ``priced``: the first price line (by ``line_no``) with an equal name."""
    return _priced(weights, first_per_key(prices, "name", "line_no", ["unit_price"]))


def _cost(priced, price):
    return F.when(priced, F.col("weight") * price).otherwise(F.lit(0.0))


def cost_broadcast(spark: SparkSession, base: str) -> DataFrame:
    """Cost of each weighing from the first price-list entry with an equal name; 0.0 if none."""
    priced = price_exact(_weights(spark, base), _prices(spark, base))
    return priced.select("weigh_id", "name", _cost(F.col("priced"), F.col("price")).alias("cost"))


COST_BROADCAST_SQL = """
WITH p AS (
  SELECT name, arg_min(unit_price, line_no) AS price
  FROM fruit_prices WHERE unit_price IS NOT NULL GROUP BY name
)
SELECT w.weigh_id, w.name,
       CASE WHEN p.name IS NOT NULL THEN w.weight * p.price ELSE 0.0 END AS cost
FROM fruit_weights w LEFT JOIN p ON w.name = p.name
"""


def cost_parameter_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Cost of each weighing from job-wide ``name -> price`` parameters; 0.0 if missing.

    The parameters are built from the price list in line order, a later
    line overwriting an earlier one, and shipped once to every task.
    """
    latest = last_per_key(_prices(spark, base), "name", "line_no", ["unit_price"])
    priced = _priced(_weights(spark, base), latest)
    return priced.select("weigh_id", "name", _cost(F.col("priced"), F.col("price")).alias("cost"))


COST_PARAMETER_LOOKUP_SQL = """
WITH p AS (
  SELECT name, arg_max(unit_price, line_no) AS price
  FROM fruit_prices WHERE unit_price IS NOT NULL GROUP BY name
)
SELECT w.weigh_id, w.name,
       CASE WHEN p.name IS NOT NULL THEN w.weight * p.price ELSE 0.0 END AS cost
FROM fruit_weights w LEFT JOIN p ON w.name = p.name
"""


def cost_suffix_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Cost from the first price line whose (trimmed) name is a suffix of the weighing's name."""
    lines = (read_table(spark, base, "fruit_prices")
             .select("line_no", trim_ascii(F.col("name")).alias("pname"), "unit_price")
             .where((F.col("pname") != "") & F.col("unit_price").isNotNull()))
    weights = _weights(spark, base)
    matches = broadcast_if_small(suffix_matches(weights, lines))
    matched = weights.join(matches, weights["name"] == F.col("_name"), "left")
    has = F.col("_m").isNotNull()
    return matched.select(
        "weigh_id", F.when(has, F.col("_m.pname")).otherwise(F.col("name")).alias("name"),
        F.col("_m.line_no").alias("line_no"),
        _cost(has, F.col("_m.unit_price")).alias("cost"))


COST_SUFFIX_LOOKUP_SQL = """
WITH p AS (
  SELECT line_no, trim(name, ' ' || chr(9) || chr(10) || chr(13)) AS pname, unit_price
  FROM fruit_prices
  WHERE trim(name, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND unit_price IS NOT NULL
), m AS (
  SELECT w.weigh_id, arg_min(p.line_no, p.line_no) AS line_no
  FROM fruit_weights w JOIN p ON suffix(w.name, p.pname)
  GROUP BY w.weigh_id
)
SELECT w.weigh_id, coalesce(p.pname, w.name) AS name, m.line_no,
       CASE WHEN m.line_no IS NOT NULL THEN w.weight * p.unit_price ELSE 0.0 END AS cost
FROM fruit_weights w LEFT JOIN m ON w.weigh_id = m.weigh_id
LEFT JOIN p ON p.line_no = m.line_no
"""


def suffix_matches(weights: DataFrame, lines: DataFrame) -> DataFrame:
    """For each distinct name of ``weights`` (``_name``) the first price line whose name is a suffix of it (``_m``).

    Every suffix that is no longer than the longest price name is looked up
    by equality. Names repeat, so this touches far fewer rows than the weighings.
    """
    first = first_per_key(lines, "pname", "line_no", ["line_no", "unit_price"])
    longest = lines.agg(F.max(F.char_length("pname"))).first()[0] or 0
    names = weights.where(F.char_length("name") > 0).select(F.col("name").alias("_name")).distinct()
    length = F.least(F.char_length("_name"), F.lit(longest))
    suffixes = names.where(length > 0).select("_name", F.explode(F.transform(
        F.sequence(F.lit(1), length), lambda n: F.right("_name", n))).alias("_suffix"))
    hits = suffixes.join(broadcast_if_small(first), F.col("_suffix") == F.col("pname"))
    return hits.groupBy("_name").agg(F.min_by(F.struct("line_no", "pname", "unit_price"), "line_no").alias("_m"))


def store_hourly_cost(spark: SparkSession, base: str) -> DataFrame:
    """Per store and hour: weighings, unpriced weighings, total weight and total cost."""
    priced = price_exact(_weights(spark, base), _prices(spark, base))
    cost = _cost(F.col("priced"), F.col("price"))
    hour = ms_to_ts(window_start_ms(F.unix_millis("weighed_at"), 3_600_000))
    return (priced.withColumn("hour_start", hour).withColumn("cost", cost)
            .groupBy("store_id", "hour_start")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(~F.col("priced"), 1)).alias("unpriced"),
                 F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight"),
                 F.coalesce(F.sum("cost"), F.lit(0.0)).alias("cost")))


STORE_HOURLY_COST_SQL = """
WITH p AS (
  SELECT name, arg_min(unit_price, line_no) AS price
  FROM fruit_prices WHERE unit_price IS NOT NULL GROUP BY name
), c AS (
  SELECT w.store_id, w.weight, p.name IS NOT NULL AS priced,
         CASE WHEN p.name IS NOT NULL THEN w.weight * p.price ELSE 0.0 END AS cost,
         (epoch_us(w.weighed_at) // 3600000000) * 3600000 AS h
  FROM fruit_weights w LEFT JOIN p ON w.name = p.name
)
SELECT store_id, make_timestamp(h * 1000) AS hour_start, count(*) AS n,
       count(*) FILTER (WHERE NOT priced) AS unpriced,
       coalesce(sum(weight), 0.0) AS weight, coalesce(sum(cost), 0.0) AS cost
FROM c GROUP BY store_id, h
"""


def store_income_sales_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Each store's reported income beside its priced weighings, hour by hour.

    Both sides are added up before they meet, so hours that only one of them
    knows stay, with zeros for the other.
    """
    hour = 3_600_000
    reported = timed_income(spark, base).groupBy("store_id", window_start_ms(F.col("time_ms"), hour).alias("_hour")).agg(
        F.sum("money").alias("income"), F.count(F.lit(1)).alias("lines"))
    priced = price_exact(_weights(spark, base), _prices(spark, base))
    sold = priced.groupBy("store_id", window_start_ms(F.unix_millis("weighed_at"), hour).alias("_hour")).agg(
        F.sum(_cost(F.col("priced"), F.col("price"))).alias("sales"), F.count(F.lit(1)).alias("weighings"))

    def known(name: str, nothing: int | float):
        return F.coalesce(name, F.lit(nothing)).alias(name)

    return reported.join(sold, ["store_id", "_hour"], "full").select(
        "store_id", ms_to_ts(F.col("_hour")).alias("hour_start"), known("income", 0.0), known("lines", 0).cast("bigint").alias("lines"),
        known("sales", 0.0), known("weighings", 0).cast("bigint").alias("weighings"))


STORE_INCOME_SALES_HOURLY_SQL = "WITH " + INCOME_PARSED_CTE.strip() + """
, reported AS (
  SELECT store_id, time_ms - (((time_ms % 3600000) + 3600000) % 3600000) AS h, sum(money) AS income, count(*) AS lines
  FROM income_timed GROUP BY ALL
), p AS (
  SELECT name, arg_min(unit_price, line_no) AS price FROM fruit_prices WHERE unit_price IS NOT NULL GROUP BY name
), sold AS (
  SELECT w.store_id, (epoch_us(w.weighed_at) // 3600000000) * 3600000 AS h,
         sum(CASE WHEN p.name IS NOT NULL THEN w.weight * p.price ELSE 0.0 END) AS sales, count(*) AS weighings
  FROM fruit_weights w LEFT JOIN p ON w.name = p.name GROUP BY ALL
)
SELECT store_id, make_timestamp(h * 1000) AS hour_start, coalesce(income, 0.0) AS income, coalesce(lines, 0) AS lines,
       coalesce(sales, 0.0) AS sales, coalesce(weighings, 0) AS weighings
FROM reported FULL JOIN sold USING (store_id, h)
"""
