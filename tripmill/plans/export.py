"""Export all enriched trips, globally sorted by pickup time."""

import re
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.functions.times import to_utc
from tripmill.operators.enrich import enrich_trips
from tripmill.schema import (
    ENRICHED_COLUMNS,
    ENRICHED_SCHEMA,
    TRIP_COLUMNS,
    require_columns,
)
from tripmill.toolkit.balance import repartition_by_range
from tripmill.toolkit.files import escape_glob
from tripmill.toolkit.frames import create_local_df
from tripmill.toolkit.joins import broadcast_if_small


def order_by_pickup(trips: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Sort typed trips by ascending UTC pickup time, nulls first, and enrich them.

    Sorting happens before enrichment to keep rows narrow. Skewed pickup times are split across tasks.
    """
    sort_key = to_utc(F.col("pickup_datetime"), rules.source_zone).alias("_pickup")
    keyed_df = require_columns(trips).select(*TRIP_COLUMNS, sort_key)
    repartitioned_df, _ = repartition_by_range(keyed_df, ["_pickup"])
    return enrich_trips(repartitioned_df.sortWithinPartitions("_pickup"), rules)


def export_by_pickup(
    trips: DataFrame, path: str, rules: TripRules = DEFAULT_RULES
) -> None:
    """Write Parquet files to the new directory `path`, sorted within each file and across files by part number."""
    order_by_pickup(trips, rules).write.parquet(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported trips and add a 1-based global row number, `ordinal`.

    The ordinal is the row's position in its file plus the row count of all preceding files, avoiding another sort.
    """
    export_df = (
        spark.read.schema(ENRICHED_SCHEMA)
        .parquet(escape_glob(path))
        .select("*", "_metadata.file_name", "_metadata.row_index")
    )
    # This collects only one row per file, comparable to the file listing the reader already holds.
    row_counts = dict(
        sorted(
            export_df.groupBy("file_name").count().collect(),
            key=lambda row: _part_file_sort_key(row.file_name),
        )
    )
    offsets = zip(row_counts, accumulate(row_counts.values(), initial=1), strict=False)
    offsets_df = create_local_df(
        spark, offsets, "file_name string, first_ordinal bigint"
    )
    return export_df.join(
        broadcast_if_small(offsets_df, len(row_counts)), "file_name"
    ).select(
        (F.col("first_ordinal") + F.col("row_index")).alias("ordinal"),
        *ENRICHED_COLUMNS
    )


def _part_file_sort_key(file_name: str) -> tuple[int, int]:
    """Parse the writer task number and the per-task file number from a part file name."""
    task_number, file_number = re.match(
        r"part-(\d+)-.*[-.]c(\d+)\.", file_name
    ).groups()
    return int(task_number), int(file_number)
