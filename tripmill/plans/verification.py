"""Row-level reconciliation of the store against the landing zone."""

import logging
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.functions.times import to_utc
from tripmill.operators.enrich import enrich_trips
from tripmill.schema import ENRICHED_COLUMNS
from tripmill.sources.lake import Lake
from tripmill.sources.landing import LandingReader
from tripmill.sources.listing import list_months
from tripmill.sources.side import is_in_folder_month, read_quarantine
from tripmill.sources.store import month_folder, date_partition_filter, read_store
from tripmill.toolkit.multisets import count_occurrences, intersect_all
from tripmill.toolkit.scratch import materialize

logger = logging.getLogger(__name__)


class StoreVerificationResult(NamedTuple):
    """Reconciliation result. `differences` holds enriched trips whose `expected_copies` and `stored_copies` differ."""

    differences: DataFrame
    months_to_reload: list[str]
    skipped_months: list[str]


def verify_store(
    spark: SparkSession,
    root: str,
    store: str | None = None,
    rules: TripRules = DEFAULT_RULES,
) -> StoreVerificationResult:
    """Reconcile the landed CSV files under `root` with `store`, which defaults to the lake's store.

    The check is read-only and ignores load records. Trips are compared on all 23 columns, so a modified
    trip appears with both its old and new values. Months whose files would be rejected are skipped on
    both sides, and months without files are expected to be empty. A trip released from quarantine is
    expected under its pickup date while its source files contain it; otherwise, the next quarantine
    reprocessing run is responsible for removing it.

    The first pass compares daily checksums without shuffling any trips. Only mismatched days are then
    reread and compared row by row.
    """
    lake = Lake(root)
    files_by_month = list_months(spark, root)
    reader = LandingReader(
        spark, [file for files in files_by_month.values() for file in files]
    )
    skipped = sorted({file.folder for file in reader.missing_columns})

    def read_landed_trips(folders: Collection[str], in_month: bool) -> DataFrame:
        df = reader.only(
            [
                file
                for folder in set(folders) - set(skipped)
                for file in files_by_month.get(folder, [])
            ]
        ).rows()
        month_matches = is_in_folder_month(
            to_utc(F.col("pickup_datetime"), rules.source_zone), F.col("folder")
        )
        return enrich_trips(
            df.filter(month_matches == in_month), rules, keep=["folder"]
        )

    released_df = read_quarantine(spark, lake.rehomed).filter(
        ~month_folder().isin(skipped)
    )
    if source_folders := [
        row.folder for row in released_df.select("folder").distinct().collect()
    ]:
        unverified_df = released_df.filter(F.col("folder").isin(skipped))
        released_df = materialize(
            intersect_all(
                released_df, read_landed_trips(source_folders, in_month=False)
            ).union(unverified_df),
            "moved",
        )
    stored_df = read_store(spark, store or lake.processed).filter(
        ~month_folder().isin(skipped)
    )

    mismatches = _find_mismatched_partitions(
        read_landed_trips(files_by_month, in_month=True).union(released_df), stored_df
    )
    to_reload = sorted({folder for folder, _ in mismatches if folder})
    date_filter = date_partition_filter([date for _, date in mismatches])
    expected_df = (
        read_landed_trips(to_reload, in_month=True).union(released_df).drop("folder")
    )
    counts_df = count_occurrences(
        expected_df.filter(date_filter), stored_df.filter(date_filter)
    )
    diff_df = counts_df.filter(F.col("left_copies") != F.col("right_copies"))
    level = logging.WARNING if to_reload or skipped else logging.INFO
    logger.log(
        level,
        "months that need a reload: %s; months skipped as refused: %s",
        to_reload,
        skipped,
    )
    return StoreVerificationResult(
        diff_df.toDF(*ENRICHED_COLUMNS, "expected_copies", "stored_copies"),
        to_reload,
        skipped,
    )


def _find_mismatched_partitions(
    expected_df: DataFrame, stored_df: DataFrame
) -> list[tuple[str | None, str | None]]:
    """Return the month and date of each partition whose row count or sum of 64-bit row hashes differs."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = (
        F.xxhash64(*ENRICHED_COLUMNS, *map(F.isnull, ENRICHED_COLUMNS))
        .cast("decimal(20)")
        .alias("digest")
    )
    checksum_dfs = [
        df.select(
            F.when(F.isnotnull("month"), month_folder()).alias("folder"),
            "date",
            row_hash,
        )
        .groupBy("folder", "date")
        .agg(F.count("*").alias("rows"), F.sum("digest").alias("checksum"))
        for df in (expected_df, stored_df)
    ]
    mismatched_df = count_occurrences(*checksum_dfs).filter(
        F.col("left_copies") != F.col("right_copies")
    )
    return mismatched_df.select("folder", "date").distinct().collect()
