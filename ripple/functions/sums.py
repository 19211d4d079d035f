"""Sums of doubles that do not depend on the order of addition.

Amounts are summed as decimals with ten places. What a decimal cannot hold, digits
beyond the tenth and amounts from 10^18 on, is summed as doubles beside it, so
no amount fails or vanishes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The types of the two parts.
PARTS = "exact decimal(38,10), rest double"


def exact_part(value: Column) -> Column:
    return F.when(F.abs(value) < F.lit(1e18), value.cast("decimal(38,10)")).otherwise(
        F.when(value.isNotNull(), F.lit(0).cast("decimal(38,10)")))


def rest_part(value: Column) -> Column:
    return value - exact_part(value).cast("double")


def whole(exact: Column, rest: Column) -> Column:
    """The value of two parts, or of two sums of parts, as a double."""
    return exact.cast("double") + rest
