"""Pre-load audits of landing files. `files` and `lines` are the landing archive tables."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.text import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    is_non_blank,
    parse_time,
    split_fields,
)
from tripmill.operators.profile import profile
from tripmill.schema import TRIP_COLUMNS, TRIP_SCHEMA
from tripmill.sources.archive import current_files, current_rows
from tripmill.sources.csv_lines import get_corrupt_records, missing_columns, parse_lines
from tripmill.sources.store import read_store
from tripmill.toolkit.joins import pruned_join, skew_join

logger = logging.getLogger(__name__)

# Column types from narrowest to widest. Each numeric type also accepts values of the types before it.
_TYPES = ("int", "bigint", "double", "timestamp", "string")


def check_required_columns(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Report missing required columns, extra columns and the data line count for each file version.

    Loads enforce the same check through `LandingReader.require_columns` and `schema.require_columns`.
    """
    missing = missing_columns(F.col("header"))
    extra = F.filter(
        split_fields(F.col("header")), lambda name: ~name.isin(*TRIP_COLUMNS)
    )
    line_counts = lines.filter(is_non_blank(F.col("line"))).groupBy("file_id").count()
    return files.join(line_counts, "file_id", "left").select(
        "file_id",
        "folder",
        "file_name",
        F.array_join(missing, ",").alias("missing_columns"),
        F.array_join(extra, ",").alias("extra_columns"),
        (F.size(missing) == 0).alias("accepted"),
        F.zeroifnull("count").alias("data_lines"),
    )


def quality_report(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count rows, corrupt rows, and per-column nulls and NaNs for each landing month."""
    return profile(current_rows(files, lines), TRIP_COLUMNS, by=["folder"])


def quarantine_corrupt_lines(
    files: DataFrame, lines: DataFrame, path: str
) -> DataFrame:
    """Overwrite `path` with the corrupt lines, their source and failure reason, and return the dataset.

    The output is partitioned by landing month so each month can be fixed and redelivered independently.
    """
    corrupt_records = get_corrupt_records(current_rows(files, lines)).select(
        "file_id", "line_no", "folder", "file_name", "reason", "bad_columns", "line"
    )
    writer = corrupt_records.hint("rebalance", "folder").write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite", partitionBy="folder")
    quarantined = read_store(files.sparkSession, path, corrupt_records.schema).fillna(
        {"folder": ""}
    )
    count = quarantined.count()
    logger.log(
        logging.WARNING if count else logging.INFO,
        "quarantined %d corrupt lines in %s",
        count,
        path,
    )
    return quarantined


def infer_landing_schema(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each current file.

    Every line whose field count matches the header is scanned, so a single unparseable value makes a
    column `string`. Columns with no values also default to `string`.
    """
    headers = current_files(files).select(
        "file_id", split_fields(F.col("header")).alias("names")
    )
    field_counts = headers.select("file_id", F.size("names").alias("width"))
    type_stats = (
        skew_join(lines.filter(is_non_blank(F.col("line"))), field_counts, "file_id")
        .withColumn("fields", split_fields(F.col("line")))
        .select(
            "file_id",
            F.posexplode(F.when(F.size("fields") == F.col("width"), F.col("fields"))),
        )
        .filter(is_non_blank(F.col("col")))
        .select("file_id", "pos", _infer_narrowest_type(F.col("col")).alias("kind"))
        .groupBy("file_id", "pos")
        .agg(
            F.min("kind").alias("narrowest"),
            F.max("kind").alias("widest"),
            F.count("*").alias("filled"),
        )
    )
    has_common_type = (F.col("widest") <= _TYPES.index("double")) | (
        F.col("narrowest") == F.col("widest")
    )
    inferred_type = F.when(
        has_common_type, F.get(F.lit(list(_TYPES)), "widest")
    ).otherwise("string")
    return (
        headers.select("file_id", F.posexplode("names"))
        .join(type_stats, ["file_id", "pos"], "left")
        .select(
            "file_id",
            (F.col("pos") + 1).alias("ordinal"),
            F.col("col").alias("column_name"),
            inferred_type.alias("detected_type"),
            F.zeroifnull("filled").alias("filled_values"),
        )
    )


def preview_landing(
    files: DataFrame, lines: DataFrame, row_limit: int = 5, corrupt_limit: int = 20
) -> DataFrame:
    """Return the first rows and first corrupt rows of each landing month, both parsed and as raw text."""
    logger.info(
        "columns %s; schema %s", ", ".join(TRIP_COLUMNS), TRIP_SCHEMA.simpleString()
    )
    arrival_window = Window.partitionBy("folder").orderBy(
        "landed_at", "file_id", "line_no"
    )

    def limit_per_month(df: DataFrame, kind: str, limit: int) -> DataFrame:
        # Spark applies the limit within each task before the shuffle.
        ranked = df.withColumn("ordinal", F.row_number().over(arrival_window)).filter(
            F.col("ordinal") <= limit
        )
        return ranked.select(
            F.lit(kind).alias("kind"), "ordinal", "file_id", "line_no", "line"
        )

    current_versions = current_files(files)
    raw_lines = skew_join(
        lines.filter(is_non_blank(F.col("line"))), current_versions, "file_id"
    )
    corrupt_records = get_corrupt_records(
        parse_lines(current_versions, lines, "file_id")
    )
    preview_lines = limit_per_month(raw_lines, "first", row_limit).union(
        limit_per_month(corrupt_records, "corrupt", corrupt_limit)
    )
    return parse_lines(current_versions, preview_lines, "file_id").select(
        "folder", "kind", "ordinal", "file_id", "line_no", *TRIP_COLUMNS, "line"
    )


def file_version_diff(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count unchanged, removed and added lines between each replaced file and its next version.

    Lines are compared as multisets of exact text, so order is ignored. A withdrawn file has no next
    version, so all of its lines count as removed.
    """
    version_window = Window.partitionBy("folder", "file_name").orderBy(
        "landed_at", "file_id"
    )
    replaced_files = files.withColumns(
        {
            "next_file_id": F.lead("file_id").over(version_window),
            "header_changed": F.lead("header").over(version_window) != F.col("header"),
        }
    ).filter(F.isnotnull("replaced_at"))

    def tag_version(id_column: str, is_old: bool) -> Column:
        return F.struct(
            F.col(id_column).alias("file_id"), F.lit(is_old).alias("is_old")
        )

    tagged_versions = replaced_files.select(
        F.col("file_id").alias("change"),
        F.inline(
            F.array(tag_version("file_id", True), tag_version("next_file_id", False))
        ),
    )
    line_counts = (
        pruned_join(lines, tagged_versions, "file_id")
        .groupBy("change", "line")
        .agg(
            F.count_if("is_old").alias("old"), F.count_if(~F.col("is_old")).alias("new")
        )
        .groupBy(F.col("change").alias("file_id"))
        .agg(
            F.sum(F.least("old", "new")).alias("kept"),
            F.sum("old").alias("old"),
            F.sum("new").alias("new"),
        )
    )
    return (
        replaced_files.join(line_counts, "file_id", "left")
        .fillna(0, ["kept", "old", "new"])
        .select(
            "file_id",
            "next_file_id",
            "folder",
            "file_name",
            F.col("kept").alias("kept_lines"),
            (F.col("old") - F.col("kept")).alias("removed_lines"),
            (F.col("new") - F.col("kept")).alias("added_lines"),
            "header_changed",
        )
    )


def _infer_narrowest_type(text: Column) -> Column:
    """Return the index in `_TYPES` of the narrowest type that can represent the value."""
    integer_type_index = (
        F.when(text.try_cast("int").isNotNull(), _TYPES.index("int"))
        .when(text.try_cast("bigint").isNotNull(), _TYPES.index("bigint"))
        .otherwise(_TYPES.index("double"))
    )
    return (
        F.when(text.rlike(INTEGER_PATTERN), integer_type_index)
        .when(text.rlike(NUMBER_PATTERN), _TYPES.index("double"))
        .when(parse_time(text).isNotNull(), _TYPES.index("timestamp"))
        .otherwise(_TYPES.index("string"))
    )
