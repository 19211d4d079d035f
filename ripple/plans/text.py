"""Word counts, tokenising, routing and folding over lines of text files.

``text_lines`` holds one row per line with its file (``source``), line
number and arrival time. Tokenising is JVM-side (``split`` + ``filter``);
counts aggregate on the map side, so frequent words cost nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripple.functions.text import explode_tokens, space_tokens, word_tokens
from ripple.functions.udfs import prefixer
from ripple.operators.aggregates import heavy_hitters, records_per_task
from ripple.operators.ordered import Running, running
from ripple.operators.windows import time_window_agg
from ripple.session import new_work_dir, ship_library
from ripple.sources.files import keyed_text_sink, text_scan
from ripple.sources.tables import read_table

LONG_WORD = 5

# DuckDB: the same tokenisers, as list expressions.
SPACE_TOKENS_SQL = ("list_filter(regexp_split_to_array(line, '[ \\t\\n\\x0B\\f\\r]+'), "
                    "lambda t: t <> '')")
WORD_TOKENS_SQL = "list_filter(regexp_split_to_array(line, '[^A-Za-z0-9_]+'), lambda t: t <> '')"
LOWER_WORD_TOKENS_SQL = ("list_filter(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+'), "
                         "lambda t: t <> '')")


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "text_lines")


def count_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of each white-space token over all lines."""
    words = lines.select(F.explode(space_tokens(F.col(line))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def batch_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Count each white-space token over the whole corpus, case and punctuation kept."""
    return count_words(_lines(spark, base))


BATCH_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({SPACE_TOKENS_SQL}) AS word FROM text_lines)
GROUP BY word
"""


def word_upper_length(spark: SparkSession, base: str) -> DataFrame:
    """Every white-space token with its full Unicode upper case and its length in code points."""
    toks = explode_tokens(_lines(spark, base), space_tokens(F.col("line")), ["line_id"], "word")
    return toks.select("line_id", "pos", "word", F.upper("word").alias("word_upper"),
                       F.char_length(F.btrim("word", F.lit(" "))).alias("length"))


WORD_UPPER_LENGTH_SQL = f"""
SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
       upper(replace(word, 'ß', 'SS')) AS word_upper,
       CAST(length(trim(word, ' ')) AS INTEGER) AS length
FROM (SELECT line_id, unnest({SPACE_TOKENS_SQL}) AS word,
             unnest(generate_series(1, len({SPACE_TOKENS_SQL}))) AS pos
      FROM text_lines)
"""


def token_flat_map(spark: SparkSession, base: str) -> DataFrame:
    """One row per word token of each line, split on non-word characters."""
    return explode_tokens(_lines(spark, base), word_tokens(F.col("line")), ["line_id"], "token")


TOKEN_FLAT_MAP_SQL = f"""
SELECT line_id, CAST(pos AS INTEGER) AS pos, token
FROM (SELECT line_id, unnest({WORD_TOKENS_SQL}) AS token,
             unnest(generate_series(1, len({WORD_TOKENS_SQL}))) AS pos
      FROM text_lines)
"""


def side_outputs(lines: DataFrame, long_word: int = LONG_WORD) -> tuple[DataFrame, DataFrame]:
    """Lower-cased word tokens split into a main output of ``(word, 1)`` and a side output.

    Long words (more than ``long_word`` characters) go to the main output;
    the rest to the side output as ``word:length``. Two complementary
    filters over one tokenised frame.
    """
    toks = explode_tokens(lines, word_tokens(F.col("line"), lower=True), ["line_id"], "word")
    is_long = F.char_length("word") > long_word
    main = toks.where(is_long).select("line_id", "pos", "word", F.lit(1).alias("n"))
    side = toks.where(~is_long).select(
        "line_id", "pos", "word",
        F.concat("word", F.lit(":"), F.char_length("word").cast("string")).alias("side_text"))
    return main, side


def long_word_side_output(spark: SparkSession, base: str) -> DataFrame:
    """Both outputs of the long-word split, tagged ``main`` or ``side``, in one frame."""
    main, side = side_outputs(_lines(spark, base))
    cols = ["line_id", "pos", "output", "word", "n", "side_text"]
    return (main.withColumn("output", F.lit("main"))
            .withColumn("side_text", F.lit(None).cast("string")).select(*cols)
            .unionByName(side.withColumn("output", F.lit("side"))
                         .withColumn("n", F.lit(None).cast("int")).select(*cols)))


LONG_WORD_SIDE_OUTPUT_SQL = f"""
WITH t AS (
  SELECT line_id, unnest({LOWER_WORD_TOKENS_SQL}) AS word,
         unnest(generate_series(1, len({LOWER_WORD_TOKENS_SQL}))) AS pos
  FROM text_lines
)
SELECT line_id, CAST(pos AS INTEGER) AS pos,
       CASE WHEN length(word) > 5 THEN 'main' ELSE 'side' END AS output, word,
       CASE WHEN length(word) > 5 THEN 1 END AS n,
       CASE WHEN length(word) > 5 THEN NULL ELSE word || ':' || length(word) END AS side_text
FROM t
"""


def tagged_word_counts(lines: DataFrame, long_word: int = LONG_WORD) -> DataFrame:
    """Counts of lower-cased words, tagged ``long`` or ``short``."""
    words = lines.select(F.explode(word_tokens(F.col("line"), lower=True)).alias("word"))
    tag = F.when(F.char_length("word") > long_word, F.lit("long")).otherwise(F.lit("short"))
    return words.groupBy(tag.alias("tag"), "word").agg(F.count(F.lit(1)).alias("n"))


def word_length_split(spark: SparkSession, base: str) -> DataFrame:
    """Route words to a ``long`` or ``short`` output location; the main output stays empty.

    Each tag is written to its own folder; the result reads both back.
    """
    path = new_work_dir(spark, "word_length_split")
    counts = tagged_word_counts(_lines(spark, base))
    counts.write.mode("overwrite").partitionBy("tag").parquet(path)
    return spark.read.schema("word string, n bigint, tag string").parquet(path).select("tag", "word", "n")


WORD_LENGTH_SPLIT_SQL = f"""
SELECT CASE WHEN length(word) > 5 THEN 'long' ELSE 'short' END AS tag, word, count(*) AS n
FROM (SELECT unnest({LOWER_WORD_TOKENS_SQL}) AS word FROM text_lines)
GROUP BY 1, 2
"""


def ingestion_time_long_word_count(spark: SparkSession, base: str,
                                   long_word: int = LONG_WORD) -> DataFrame:
    """Long words per 3 s window of arrival (ingestion) time."""
    words = _lines(spark, base).select(
        "received_at", F.explode(word_tokens(F.col("line"), lower=True)).alias("word"))
    words = words.where(F.char_length("word") > long_word)
    return time_window_agg(words, ["word"], "received_at", "3 seconds",
                           [F.count(F.lit(1)).alias("n")])


INGESTION_TIME_LONG_WORD_COUNT_SQL = f"""
SELECT word, make_timestamp(w * 1000) AS window_start, make_timestamp((w + 3000) * 1000) AS window_end,
       count(*) AS n
FROM (SELECT (epoch_us(received_at) // 3000000) * 3000 AS w,
             unnest({LOWER_WORD_TOKENS_SQL}) AS word FROM text_lines)
WHERE length(word) > 5
GROUP BY word, w
"""


def word_count_per_source(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each white-space token per file, reduced per ``(source, word)`` group."""
    words = _lines(spark, base).select("source", F.explode(space_tokens(F.col("line"))).alias("word"))
    return words.groupBy("source", "word").agg(F.count(F.lit(1)).alias("n"))


WORD_COUNT_PER_SOURCE_SQL = f"""
SELECT source, word, count(*) AS n
FROM (SELECT source, unnest({SPACE_TOKENS_SQL}) AS word FROM text_lines)
GROUP BY source, word
"""


def source_text_rebuild(spark: SparkSession, base: str) -> DataFrame:
    """Each file's lines folded back, in line order, into one LF-joined document."""
    lines = _lines(spark, base)
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "line_id", "line")))
    return lines.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.array_join(F.transform(ordered, lambda r: r["line"]), "\n").alias("text"))


SOURCE_TEXT_REBUILD_SQL = """
SELECT source, count(*) AS n_lines, string_agg(line, chr(10) ORDER BY line_no, line_id) AS text
FROM text_lines GROUP BY source
"""


def text_totals(spark: SparkSession, base: str) -> DataFrame:
    """The whole corpus folded to one row: lines, blank lines, tokens, characters, longest line."""
    lines = _lines(spark, base)
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("line").rlike(r"^[ \t\n\x0B\f\r]*$"), 1)).alias("empty_lines"),
        F.coalesce(F.sum(F.size(space_tokens(F.col("line")))), F.lit(0)).cast("bigint")
        .alias("tokens"),
        F.coalesce(F.sum(F.char_length("line")), F.lit(0)).cast("bigint").alias("chars"),
        F.max(F.char_length("line")).cast("int").alias("longest"))


TEXT_TOTALS_SQL = f"""
SELECT count(*) AS lines,
       count(*) FILTER (WHERE regexp_full_match(line, '[ \\t\\n\\x0B\\f\\r]*')) AS empty_lines,
       CAST(sum(len({SPACE_TOKENS_SQL})) AS BIGINT) AS tokens,
       CAST(sum(length(line)) AS BIGINT) AS chars, CAST(max(length(line)) AS INTEGER) AS longest
FROM text_lines
"""


def partition_record_count(spark: SparkSession, base: str) -> DataFrame:
    """Rows read by each parallel task of the scan."""
    return records_per_task(_lines(spark, base))


def prefixed_token_map(spark: SparkSession, base: str, prefix: str = "prefix") -> DataFrame:
    """Every white-space token tagged ``prefix:token`` by a function set up once per task."""
    ship_library(spark)
    toks = explode_tokens(_lines(spark, base), space_tokens(F.col("line")), ["line_id"], "token")
    return toks.select("line_id", "pos", prefixer(prefix)(F.col("token")).alias("tagged"))


PREFIXED_TOKEN_MAP_SQL = f"""
SELECT line_id, CAST(pos AS INTEGER) AS pos, 'prefix:' || token AS tagged
FROM (SELECT line_id, unnest({SPACE_TOKENS_SQL}) AS token,
             unnest(generate_series(1, len({SPACE_TOKENS_SQL}))) AS pos
      FROM text_lines)
"""


def text_by_source_files(spark: SparkSession, base: str) -> DataFrame:
    """Write each file's lines to its own folder (values only), then read all folders back."""
    path = new_work_dir(spark, "text_by_source")
    keyed_text_sink(_lines(spark, base), "source", "line", path)
    return text_scan(spark, path, "source").select("source", F.col("value").alias("line"))


TEXT_BY_SOURCE_FILES_SQL = "SELECT source, line FROM text_lines"


def running_word_totals(spark: SparkSession, base: str) -> DataFrame:
    """After every word token (line order, then position), that word's total so far."""
    toks = explode_tokens(_lines(spark, base), word_tokens(F.col("line")), ["line_id"], "word")
    totals = running(toks, ["word"], ["line_id", "pos"], [Running("total", "count")])
    return totals.select("line_id", "pos", "word", "total")


RUNNING_WORD_TOTALS_SQL = f"""
SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
FROM (SELECT line_id, unnest({WORD_TOKENS_SQL}) AS word,
             unnest(generate_series(1, len({WORD_TOKENS_SQL}))) AS pos
      FROM text_lines)
"""


def word_heavy_hitters(spark: SparkSession, base: str, support: float = 0.001,
                       error: float = 0.0001) -> DataFrame:
    """Frequent white-space tokens of the corpus with estimated counts, in bounded memory."""
    words = _lines(spark, base).select(F.explode(space_tokens(F.col("line"))).alias("word"))
    return heavy_hitters(words, "word", support, error)


def stream_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Continuously updated word counts over the line stream; the final count per word."""
    from ripple.streaming.jobs import run_word_count_stream

    return run_word_count_stream(spark, base)


STREAM_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({WORD_TOKENS_SQL}) AS word FROM text_lines)
GROUP BY word
"""


def word_session_count_stream(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each word per burst in the live lines; a burst ends after 10 s without the word."""
    from ripple.streaming.sessions import run_word_sessions

    return run_word_sessions(spark, base)


WORD_SESSION_COUNT_STREAM_SQL = f"""
WITH words AS (
  SELECT unnest({SPACE_TOKENS_SQL}) AS word, epoch_us(received_at) AS t FROM text_lines
), counted AS (
  SELECT word, t, count(*) AS n FROM words GROUP BY word, t
), opened AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY word ORDER BY t) <= 10000000 THEN 0 ELSE 1 END AS opens FROM counted
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY word ORDER BY t) AS session FROM opened
)
SELECT word, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + 10000000) AS session_end, sum(n) AS n
FROM numbered GROUP BY word, session
"""
