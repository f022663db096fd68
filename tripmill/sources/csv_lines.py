"""Parse raw CSV lines into typed trips.

Spark's CSV source applies an explicit schema by position, ignoring the header, and only detects
errors in the columns that a query reads. Landed files can reorder and add columns, so this module
maps fields by name using each file's header and validates the whole line.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.numbers import truncated_count
from tripmill.functions.reuse import built_once
from tripmill.functions.text import is_non_blank, parse_number, parse_time, split_fields
from tripmill.schema import CORRUPT_RECORD, TIME_COLUMNS, TRIP_COLUMNS
from tripmill.toolkit.fence import with_columns_barrier
from tripmill.toolkit.joins import skew_join


def missing_columns(header: Column) -> Column:
    """Return an array of the required columns missing from a header line, in canonical order."""
    return F.array_except(F.lit(list(TRIP_COLUMNS)), split_fields(header))


def parse_lines(
    files_df: DataFrame,
    lines_df: DataFrame,
    join_key: str,
    extra_columns: Sequence[str] = (),
    files_bytes: int | None = None,
) -> DataFrame:
    """Return one row per non-blank line, with the columns of both inputs and the eleven typed trip columns.

    `files_df` has a `header` column and `lines_df` a `line` column; they are joined on `join_key`.
    Missing, empty and unparseable values become null. A malformed line keeps its parseable values and
    is described by three more columns, which are null for valid lines:

    - `reason`: `repeated_header`, `too_few_fields`, `too_many_fields` or `bad_value`
    - `bad_columns`: for `bad_value`, a comma-separated list of the columns that failed to parse
    - `corrupt_record`: the raw line

    `extra_values` holds the raw text of each of `extra_columns`: null if the file has no such column, and
    empty if the line is too short. Pass `files_bytes` to avoid computing the size of `files_df`.
    """
    layout = {**_header_layout(), "_extra_places": _header_positions(extra_columns)}
    layouts_df = (
        files_df.withColumn("_names", split_fields(F.col("header")))
        .withColumns(layout)
        .drop("_names")
    )
    joined_df = skew_join(
        lines_df.filter(is_non_blank(F.col("line"))), layouts_df, join_key, files_bytes
    )
    extra_positions = [
        F.col("_extra_places")[index] for index in range(len(extra_columns))
    ]
    extra_values = F.array(
        *(
            F.when(pos >= 0, F.coalesce(F.get("_fields", pos), F.lit("")))
            for pos in extra_positions
        )
    )
    raw_columns = {
        **_extract_fields(),
        "extra_values": extra_values.cast("array<string>"),
    }
    extracted_df = with_columns_barrier(
        joined_df.withColumn("_fields", split_fields(F.col("line"))), raw_columns
    )
    parsed_df = with_columns_barrier(extracted_df, _parse_values())
    for step in _validation_steps():
        parsed_df = parsed_df.withColumns(step)
    return parsed_df.drop("_fields", *layout, *_extract_fields())


def get_corrupt_records(df: DataFrame) -> DataFrame:
    """Return the malformed rows, or an empty DataFrame if there is no `corrupt_record` column."""
    return df.filter(
        F.isnotnull(CORRUPT_RECORD) if CORRUPT_RECORD in df.columns else F.lit(False)
    )


@built_once
def _header_layout() -> dict[str, Column]:
    """Build expressions for the header's field count and the position of each trip column."""
    return {"_width": F.size("_names"), "_places": _header_positions(TRIP_COLUMNS)}


def _header_positions(names: Sequence[str]) -> Column:
    """Return the zero-based index of each name's first occurrence in the header, or -1 if absent."""
    return F.array(*(F.array_position("_names", name) - 1 for name in names)).cast(
        "array<int>"
    )


@built_once
def _extract_fields() -> dict[str, Column]:
    raw_columns = {
        f"_{name}": F.get("_fields", F.get("_places", index))
        for index, name in enumerate(TRIP_COLUMNS)
    }
    return {**raw_columns, "_surplus": F.size("_fields") - F.col("_width")}


@built_once
def _parse_values() -> dict[str, Column]:
    parsers = {
        name: parse_time if name in TIME_COLUMNS else parse_number
        for name in TRIP_COLUMNS
    }
    return {name: parse(F.col(f"_{name}")) for name, parse in parsers.items()}


@built_once
def _validation_steps() -> list[dict[str, Column]]:
    parse_failures = [
        F.when(F.isnull(name) & is_non_blank(F.col(f"_{name}")), name)
        for name in TRIP_COLUMNS
    ]
    field_count_diff = F.col("_surplus")
    bad_columns = F.col("bad_columns")
    reason = (
        F.when((field_count_diff == 0) & (bad_columns == ""), None)
        .when(F.col("line") == F.col("header"), "repeated_header")
        .when(field_count_diff < 0, "too_few_fields")
        .when(field_count_diff > 0, "too_many_fields")
        .otherwise("bad_value")
    )
    return [
        {"bad_columns": F.concat_ws(",", *parse_failures)},
        {"reason": reason},
        {
            # Convert after validation so that integer overflow is not reported as a parse failure.
            "passenger_count": truncated_count(F.col("passenger_count")),
            "bad_columns": F.when(F.col("reason") == "bad_value", bad_columns),
            CORRUPT_RECORD: F.when(F.isnotnull("reason"), F.col("line")),
        },
    ]
