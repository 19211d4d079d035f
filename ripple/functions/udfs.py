"""User-function forms: scalar functions with per-task setup.

These run in Python workers over Arrow batches. Use them only where a
built-in expression cannot state the logic; the equivalent built-in form is
noted with each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def with_setup(setup: Callable[[], Callable[[pd.Series], pd.Series]],
               return_type: str = "string") -> Callable[[Column], Column]:
    """A vectorised scalar function whose state is built once per task.

    ``setup`` runs once in each task (for example to open a client or load a
    table) and returns the per-batch function.
    """
    @pandas_udf(return_type)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fn = setup()
        for batch in batches:
            yield fn(batch)

    return apply


def prefixer(prefix: str) -> Callable[[Column], Column]:
    """Tag values as ``prefix:value``; the built-in form is ``concat(lit(prefix), ':', v)``."""
    def setup() -> Callable[[pd.Series], pd.Series]:
        head = f"{prefix}:"
        return lambda s: head + s

    return with_setup(setup, "string")
