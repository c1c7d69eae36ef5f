"""Wrappers that run user Python on executors.

Native expressions are preferred everywhere; these exist for logic that has no
native form. Both use Arrow batches rather than one Python call per row where
the API allows it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from types import ModuleType

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType


def ship_with_tasks(*modules: ModuleType) -> None:
    """Serialize the functions of small pure-Python helper modules by value.

    Their code then travels with each task, so executors run them without the
    package being installed. Use only for small, self-contained modules.
    """
    for module in modules:
        cloudpickle.register_pickle_by_value(module)


def parameterized_udf(fn: Callable[..., object], return_type: DataType = StringType(), **params) -> Callable[[Column], Column]:
    """A one-argument column function from ``fn(value, **params)``.

    NULL input gives NULL without calling ``fn``. For example
    ``parameterized_udf(lambda s, start, length: s[start - 1:start - 1 + length], start=16, length=2)``.
    """

    def call(value):
        return None if value is None else fn(value, **params)

    return F.udf(call, return_type, useArrow=True)


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str) -> DataFrame:
    """Map each batch of rows to a batch of output rows with a pandas function."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)
