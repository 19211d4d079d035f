"""A filter of fixed size that keeps rows without partners out of a join.

Every value sets one bit. Values whose bit is not set are surely absent;
others are let through and left to the join, so the filter never changes a
result. Its size does not grow with the data: a fuller one only filters less.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24


# An odd number that spreads ids over the bits.
_SPREAD = 0x9E3779B97F4A7C15


def bitmap(values: DataFrame) -> np.ndarray:
    """The bits of the only column (long) of ``values``: 2 MB, whatever the number of rows."""
    @F.pandas_udf("int")
    def slots(column: pd.Series) -> pd.Series:
        return pd.Series(_slots(column.to_numpy()).astype(np.int32))

    found = values.select(slots(values.columns[0]).alias("slot")).groupBy(
        F.shiftright("slot", 5).alias("word")).agg(F.bit_or(F.expr("shiftleft(1, slot & 31)")).alias("bits")).toPandas()
    words = np.zeros(BITS // 32, np.int32)
    words[found["word"]] = found["bits"]
    return words.view(np.uint8)


def _slots(values: np.ndarray) -> np.ndarray:
    return (values.astype(np.int64).view(np.uint64) * np.uint64(_SPREAD) >> np.uint64(40)).astype(np.int64)


def marked(marks: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value's bit is set."""
    slots = _slots(values)
    return marks[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 == 1
