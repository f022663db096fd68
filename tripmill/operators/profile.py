"""Single-pass data profiling for any table: counts of rows, corrupt records, nulls and NaNs."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tripmill.functions.reuse import built_once
from tripmill.functions.text import quote_identifier
from tripmill.schema import CORRUPT_RECORD
from tripmill.toolkit.frames import create_local_df

NAN_CHECKED_TYPES = ("double", "int")


def row_counts(
    raw: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run `transform` on `raw` in one pass and return `input_rows`, `corrupt_rows` and `output_rows` to detect row loss."""
    input_observation = Observation()
    output_observation = Observation()
    corrupt_count = F.count(
        _corrupt_record_column(CORRUPT_RECORD in raw.columns)
    ).alias("corrupt_rows")
    result = transform(
        raw.observe(input_observation, F.count("*").alias("input_rows"), corrupt_count)
    )
    result.observe(output_observation, F.count("*").alias("output_rows")).write.format(
        "noop"
    ).mode("append").save()
    counts = input_observation.get | output_observation.get
    return create_local_df(
        raw.sparkSession,
        [counts.values()],
        ", ".join(f"{name} bigint" for name in counts),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row with the null count of each column, keeping the original column names."""
    return df.agg(*(_count_nulls(name).alias(name) for name in df.columns))


def nan_counts(df: DataFrame, types: Collection[str] = NAN_CHECKED_TYPES) -> DataFrame:
    """Return one row with a `<column>_nan` count for each column of the given types. Nulls are not counted."""
    counts = [
        _count_nans(name).alias(f"{name}_nan")
        for name, dtype in df.dtypes
        if dtype in types
    ]
    return df.agg(F.count("*").alias("_rows"), *counts).drop("_rows")


def profile(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Return (`column_name`, `metric`, `value`) rows for each `by` group, including zero counts.

    The table-level metrics `rows` and `corrupt` use the column name `*`. Each of `columns` has a
    `nulls` metric, and numeric ones also have `nans`.
    """
    return (
        df.groupBy(*by)
        .agg(profile_entries(df, columns).alias("entries"))
        .select(*by, F.inline("entries"))
    )


def profile_entries(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build the `profile` metrics as a single array aggregate, which can also be passed to `DataFrame.observe`."""
    dtypes = dict(df.dtypes)
    numeric = tuple(name for name in columns if dtypes[name] in NAN_CHECKED_TYPES)
    return _build_metric_entries(tuple(columns), numeric, CORRUPT_RECORD in dtypes)


@built_once
def _build_metric_entries(
    columns: tuple[str, ...], numeric: tuple[str, ...], marks_corrupt: bool
) -> Column:
    counts = {
        ("*", "rows"): F.count("*"),
        ("*", "corrupt"): F.count(_corrupt_record_column(marks_corrupt)),
        **{(name, "nulls"): _count_nulls(name) for name in columns},
        **{(name, "nans"): _count_nans(name) for name in numeric},
    }
    return F.array(
        *(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(metric).alias("metric"),
                count.alias("value"),
            )
            for (name, metric), count in counts.items()
        )
    )


def _corrupt_record_column(marks_corrupt: bool) -> Column:
    return F.col(CORRUPT_RECORD) if marks_corrupt else F.lit(None)


def _count_nulls(name: str) -> Column:
    return F.count_if(F.isnull(quote_identifier(name)))


def _count_nans(name: str) -> Column:
    return F.count_if(F.isnan(quote_identifier(name)))
