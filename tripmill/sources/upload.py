"""Write trips to the landing zone."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.text import quote_identifier
from tripmill.functions.times import format_time
from tripmill.schema import TRIP_COLUMNS, require_columns
from tripmill.sources.lake import CSV_DIALECT, FLAT_FOLDER, MONTH_FOLDER_PATTERN, Lake
from tripmill.toolkit.files import FileSystem, escape_glob
from tripmill.toolkit.parallel import map_jobs
from tripmill.toolkit.settings import settings

OPEN_FILES_PER_TASK = 32


def replace_line_breaks(text: Column, line_break: str = " ") -> Column:
    """Replace each CR or LF in `text` with the `line_break` character."""
    has_break = text.contains("\n") | text.contains("\r")
    return F.when(has_break, F.translate(text, "\r\n", line_break * 2)).otherwise(text)


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "error",
    delimiter: str = ",",
    line_break: str = " ",
    by: Sequence[str] = (),
) -> None:
    """Write `df` in the landing CSV format with the given Spark save mode, partitioned by the `by` columns.

    Every file has a header, timestamps use `yyyy-MM-dd HH:mm:ss` and nulls are empty fields. Strings are
    unchanged, except that each CR or LF becomes `line_break`: one record per line keeps files splittable.
    """

    def format_column(name: str, dtype: str) -> Column:
        column = F.col(quote_identifier(name))
        if dtype.startswith("timestamp"):
            column = format_time(column)
        elif dtype == "string":
            column = replace_line_breaks(column, line_break)
        return column.alias(name)

    formatted_df = df.select(*(format_column(name, dtype) for name, dtype in df.dtypes))
    formatted_df.write.options(**CSV_DIALECT).partitionBy(*by).csv(
        path,
        mode=mode,
        sep=delimiter,
        # With a tab or control character as delimiter, Spark's reader would skip an unquoted all-null row as blank.
        quoteAll=max(delimiter) <= " ",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def land_csv(
    trips: DataFrame,
    root: str,
    year: str | None = None,
    month: str | None = None,
    append: bool = False,
) -> str:
    """Write the eleven trip columns to `landing/<year>/<month>`, or to `landing/flat` if neither is given.

    Overwrites the folder unless `append` is set; other folders are untouched. Returns the output path.
    """
    folder = FLAT_FOLDER if year is None and month is None else f"{year}/{month}"
    if folder != FLAT_FOLDER and not re.fullmatch(MONTH_FOLDER_PATTERN, folder):
        raise ValueError(
            f"year and month must have four and two digits, not {year!r} and {month!r}"
        )
    path = f"{Lake(root).landing}/{folder}"
    write_csv(
        require_columns(trips).select(*TRIP_COLUMNS),
        path,
        "append" if append else "overwrite",
    )
    return path


def land_by_folder(trips: DataFrame, root: str) -> list[str]:
    """Write each trip to the landing month in its `folder` column, falling back to the flat zone.

    All months are written to a hidden staging folder in one pass. New months are then moved into
    place, and existing months are overwritten with the staged data. Returns the output paths.
    """
    spark = trips.sparkSession
    landing_path = Lake(root).landing
    fs = FileSystem(spark, root)
    is_month = F.col("folder").rlike(rf"^{MONTH_FOLDER_PATTERN}\z")
    routed_df = require_columns(trips).select(
        *TRIP_COLUMNS,
        F.when(is_month, F.col("folder")).otherwise(FLAT_FOLDER).alias("folder"),
    )
    staging = fs.new_folder(landing_path, "_upload")
    staged_path = f"{staging.path}/trips"

    def publish_partition(partition: str) -> str:
        source = f"{staged_path}/{partition}"
        target = f"{landing_path}/{unquote(partition.removeprefix('folder='))}"
        if fs.exists(target):
            write_csv(
                spark.read.options(**CSV_DIALECT).csv(escape_glob(source)),
                target,
                "overwrite",
            )
        else:
            fs.move(source, target)
        return target

    try:
        # Concurrent writers keep one file open per month, so tasks do not have to sort by month first.
        with settings(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": OPEN_FILES_PER_TASK}
        ):
            write_csv(routed_df, staged_path, by=["folder"])
        return map_jobs(spark, publish_partition, fs.subfolders(staged_path))
    finally:
        staging.remove()
