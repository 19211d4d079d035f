"""Parsing of delimited text records into typed columns.

All parsers are Column expressions, so they run inside whole-stage codegen
and never leave the JVM. A field is validated with an anchored pattern before
it is cast, which keeps the rules identical across engines: a 32-bit integer
is an optional sign and digits, a decimal number additionally allows a point
followed by digits. Values outside the type's range fail like any other text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space trimmed around fields: space, tab, CR, LF.
FIELD_SPACE = " \t\r\n"
INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def trim_ascii(col: Column) -> Column:
    """Remove leading and trailing ASCII white space (not other Unicode spaces)."""
    return F.btrim(col, F.lit(FIELD_SPACE))


def field(parts: Column, index: int) -> Column:
    """The 0-based field of a split array, null when the line has fewer fields."""
    return F.get(parts, index)


def as_int(text: Column) -> Column:
    """32-bit integer, or null when the text is not one."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def as_long(text: Column) -> Column:
    """64-bit integer, or null when the text is not one."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("bigint"))


def as_decimal_double(text: Column) -> Column:
    """A plain decimal number read as a double, or null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def emit_fields(df: DataFrame, keep: list[str], fields: dict[str, Column]) -> DataFrame:
    """Project ``keep`` plus computed ``fields``, computing each field once per row.

    The fields come out of a one-row generator. Catalyst pushes a filter on
    a plain projection's outputs down by substituting their expressions,
    which would repeat the parsing once per reference (and below any
    repartition); a filter on generator outputs stays above the generator.
    """
    row = F.struct(*[c.alias(n) for n, c in fields.items()])
    return df.select(*keep, F.inline(F.array(row)))


def _fields(df: DataFrame, line: str, sep: str, count: int) -> DataFrame:
    """Split ``line`` once and add the first ``count`` trimmed fields as ``_f0``..."""
    parts = df.withColumn("_parts", F.split(F.col(line), sep, -1))
    return parts.select(
        "*", F.coalesce(F.size("_parts"), F.lit(0)).alias("_nf"),
        *[trim_ascii(field(F.col("_parts"), i)).alias(f"_f{i}") for i in range(count)])


def parse_income(df: DataFrame, line: str = "line") -> DataFrame:
    """Parse ``store:money[:time_ms]`` lines, replacing a bad record by a default.

    Adds ``valid``, ``store_id``, ``money``, ``time_ms`` and ``has_time``. A
    record is valid when store and money both parse; an invalid one becomes
    store 0, money 0.0 and no time, with ``valid`` false, so a real store 0
    remains distinguishable. Fields after the third are ignored. Each step
    is its own projection, so a line is split and matched only once.
    """
    staged = _fields(df, line, ":", 3)
    staged = staged.select("*", as_int(F.col("_f0")).alias("_s"),
                           as_decimal_double(F.col("_f1")).alias("_m"),
                           as_long(F.col("_f2")).alias("_t"))
    staged = staged.select("*", (F.col("_s").isNotNull() & F.col("_m").isNotNull()).alias("valid"))
    valid = F.col("valid")
    return emit_fields(staged, df.columns, {
        "valid": valid,
        "store_id": F.when(valid, F.col("_s")).otherwise(F.lit(0)),
        "money": F.when(valid, F.col("_m")).otherwise(F.lit(0.0)),
        "time_ms": F.when(valid, F.col("_t")),
        "has_time": valid & F.col("_t").isNotNull()})


def with_quarantine_reason(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``reason``: the first failing check when store, money and time are all required.

    ``missing_field`` (fewer than three fields), ``bad_store``, ``bad_money``
    or ``bad_time``; null for a clean line. Also adds the parsed
    ``store_id``, ``money`` and ``time_ms`` (null where they fail).
    """
    staged = _fields(df, line, ":", 3)
    staged = staged.select("*", as_int(F.col("_f0")).alias("store_id"),
                           as_decimal_double(F.col("_f1")).alias("money"),
                           as_long(F.col("_f2")).alias("time_ms"))
    reason = (F.when(F.col("_nf") < 3, F.lit("missing_field"))
              .when(F.col("store_id").isNull(), F.lit("bad_store"))
              .when(F.col("money").isNull(), F.lit("bad_money"))
              .when(F.col("time_ms").isNull(), F.lit("bad_time")))
    return emit_fields(staged, df.columns, {
        "store_id": F.col("store_id"), "money": F.col("money"), "time_ms": F.col("time_ms"),
        "reason": reason})


def parse_tick(df: DataFrame, line: str = "line") -> DataFrame:
    """Parse ``name:time_ms`` lines; adds ``name``, ``time_ms`` and ``valid``.

    A line is valid with at least two fields, a non-empty name and a 64-bit
    integer time (trimmed). The name is kept exactly as written.
    """
    parts = df.withColumn("_parts", F.split(F.col(line), ":", -1))
    staged = parts.select("*", F.coalesce(F.size("_parts"), F.lit(0)).alias("_nf"),
                          field(F.col("_parts"), 0).alias("name"),
                          trim_ascii(field(F.col("_parts"), 1)).alias("_f1"))
    staged = staged.select("*", as_long(F.col("_f1")).alias("time_ms"))
    valid = (F.col("_nf") >= 2) & (F.col("name") != "") & F.col("time_ms").isNotNull()
    return emit_fields(staged, df.columns, {
        "name": F.col("name"), "time_ms": F.col("time_ms"),
        "valid": F.coalesce(valid, F.lit(False))})


def parse_kv(df: DataFrame, line: str = "line") -> DataFrame:
    """Parse ``id,value`` lines; adds ``id`` (bigint), ``value`` (int), ``valid``."""
    staged = _fields(df, line, ",", 2)
    staged = staged.select("*", as_long(F.col("_f0")).alias("id"),
                           as_int(F.col("_f1")).alias("value"))
    valid = (F.col("_nf") >= 2) & F.col("id").isNotNull() & F.col("value").isNotNull()
    return emit_fields(staged, df.columns, {
        "id": F.col("id"), "value": F.col("value"), "valid": F.coalesce(valid, F.lit(False))})


def require_valid(df: DataFrame, valid: str, what: str, seq: str = "seq") -> DataFrame:
    """Fail the job on the first row whose ``valid`` flag is false.

    The check is a filter, so it cannot be pruned away by a projection; the
    error names the row's ``seq``.
    """
    message = F.concat(F.lit(f"malformed {what} at seq "), F.col(seq).cast("string"))
    return df.where(F.when(F.col(valid), F.lit(True)).otherwise(F.raise_error(message)))


def age_as_int(col: Column) -> Column:
    """Stored age text as a 32-bit integer: trimmed, optional sign, digits; else null."""
    return as_int(trim_ascii(col))
