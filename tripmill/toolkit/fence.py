"""An optimization barrier between two expensive per-row transformations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns like `withColumns`, but prevent their expressions from being inlined downstream.

    The values pass through a generator that yields one row per input row. This blocks predicate pushdown,
    which would recompute them for each reference. It also ends the generated Java method, which would be
    interpreted rather than JIT-compiled if it grew beyond 8,000 bytes.
    """
    with_struct = df.withColumn(
        "_fenced", F.struct(*(column.alias(name) for name, column in columns.items()))
    )
    return with_struct.select("*", F.inline(F.array("_fenced"))).drop("_fenced")
