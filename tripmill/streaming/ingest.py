"""Incremental, exactly-once ingestion of landing zone files into an enriched dataset."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.functions.times import pickup_day
from tripmill.operators.enrich import enrich_trips
from tripmill.schema import TRIP_COLUMNS
from tripmill.sources.lake import Lake
from tripmill.sources.landing import LandingReader
from tripmill.sources.listing import LandedFile, by_month, file_entries, landed_files
from tripmill.sources.store import read_store, write_partitioned
from tripmill.streaming.runner import FILE_SOURCE_OPTIONS, run_available_now
from tripmill.toolkit.files import FileSystem
from tripmill.toolkit.frames import create_local_df
from tripmill.toolkit.journal import Journal
from tripmill.toolkit.settings import settings

logger = logging.getLogger(__name__)

# Bounds how much data is reprocessed after a crash. A single larger file gets its own batch.
MAX_BYTES_PER_BATCH = 512 << 30

_REPORT_DDLS = {
    "refused": "path string, missing_columns array<string>",
    "ignored": "path string",
}
_BINARY_FILES_DDL = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_QUERY_ID_PROPERTY = "sql.streaming.queryId"
# Each daily file has a fixed creation cost, so even a small batch is written using all cores.
_SMALL_TASK_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}


def ingest_new_files(
    spark: SparkSession,
    root: str,
    output: str,
    checkpoint: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
    rules: TripRules = DEFAULT_RULES,
) -> None:
    """Enrich the monthly CSV files that have landed since the last run, and append them to `output`.

    Every non-blank line is kept, partitioned by its pickup year, month and date. Files missing a required
    column are rejected entirely and listed by `read_refused_files`; files that are not monthly CSV files
    are listed by `read_ignored_files`. Files are tracked by path, so a corrected file with the same name
    must go through the monthly load instead.
    """
    lake = Lake(root)
    if not FileSystem(spark, root).exists(lake.landing):
        raise FileNotFoundError(f"there is no landing zone at {lake.landing}")
    # Columns vary between files, so stream the file paths and map each file to the trip schema by its header.
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILES_DDL)
    new_files = file_entries(
        reader.options(
            **FILE_SOURCE_OPTIONS, maxBytesPerTrigger=max_bytes_per_batch
        ).load(lake.landing)
    )
    journal = Journal(
        spark,
        output,
        "ingest",
        lambda staging_dir: _publish_batch(
            FileSystem(spark, output), staging_dir, output
        ),
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_key = (
            f"{spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)}-{batch_id}"
        )
        journal.run(
            lambda staging_dir: _stage_batch(
                spark, landed_files(spark, root, batch_df.collect()), staging_dir, rules
            ),
            batch_key,
        )

    run_available_now(
        spark, {"ingest": new_files.writeStream.foreachBatch(append_batch)}, checkpoint
    )


def read_refused_files(spark: SparkSession, output: str) -> DataFrame:
    """Return the `path` and `missing_columns` of every rejected file, across all runs."""
    return _read_report(spark, output, "refused")


def read_ignored_files(spark: SparkSession, output: str) -> DataFrame:
    """Return the `path` of every file found outside the monthly layout and the flat zone, across all runs."""
    return _read_report(spark, output, "ignored")


def _read_report(spark: SparkSession, output: str, name: str) -> DataFrame:
    return read_store(
        spark, f"{output}/_reports/{name}", StructType.fromDDL(_REPORT_DDLS[name])
    )


def _stage_batch(
    spark: SparkSession, files: Sequence[LandedFile], staging_dir: str, rules: TripRules
) -> None:
    """Write a batch's enriched trips and reports to `staging_dir`, reading and parsing each line once."""
    reader = LandingReader(
        spark,
        [file for month_files in by_month(files).values() for file in month_files],
    )
    rejected = [(file.uri, missing) for file, missing in reader.missing_columns.items()]
    for path, missing in rejected:
        logger.warning("refused %s, which lacks %s", path, ", ".join(missing))
    for name, rows in {
        "refused": rejected,
        "ignored": [(file.uri,) for file in files if file.is_ignored],
    }.items():
        if rows:
            create_local_df(spark, rows, _REPORT_DDLS[name]).coalesce(1).write.parquet(
                f"{staging_dir}/reports/{name}"
            )

    rows = reader.only(
        [file for file in reader.files if file not in reader.missing_columns]
    ).rows()
    # Counting rows per day first would require caching or parsing twice. Rebalancing also splits skewed days.
    by_day = rows.select(*TRIP_COLUMNS, pickup_day()).hint("rebalance", "pickup_day")
    with settings(spark, _SMALL_TASK_SETTINGS):
        write_partitioned(enrich_trips(by_day, rules), f"{staging_dir}/trips")


def _publish_batch(fs: FileSystem, staging_dir: str, output: str) -> None:
    fs.merge_into(f"{staging_dir}/trips", output)
    fs.merge_into(f"{staging_dir}/reports", f"{output}/_reports")
