"""Multi-month loads: the initial backfill, and reloads after source files are corrected or removed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.functions.numbers import sum_finite_revenue
from tripmill.plans.load_ledger import LoadLedger, MonthReport
from tripmill.plans.monthly_load import load_months
from tripmill.sources.catalog import register_dataset
from tripmill.sources.findings import register_findings, summarize_findings
from tripmill.sources.lake import Lake
from tripmill.sources.listing import LandedFile, list_months
from tripmill.sources.side import read_quarantine
from tripmill.sources.store import month_folder, read_months, read_store
from tripmill.toolkit.frames import create_local_df
from tripmill.toolkit.scratch import materialize


class MonthsFailedError(RuntimeError):
    """Raised when some months fail to load. The others are unaffected, and a rerun retries only the failed ones."""


def backfill_months(
    spark: SparkSession,
    root: str,
    stop_after: int | None = None,
    rules: TripRules = DEFAULT_RULES,
) -> list[MonthReport]:
    """Load every pending landing month, oldest first, and return their reports.

    A month is complete once it has been loaded or rejected with its current files and rules, so a restart
    skips complete months and reloads partially written ones. `stop_after` limits the months processed.
    """
    ledger_reports = LoadLedger(spark, root).reports()
    pending_months = [
        (folder, files)
        for folder, files in list_months(spark, root).items()
        if not (
            folder in ledger_reports and ledger_reports[folder].settles(files, rules)
        )
    ]
    return _load_all(spark, root, dict(pending_months[:stop_after]), rules)


def reconcile_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile the input, corrupt, stored and quarantined row counts of every month in the ledger.

    Stored and quarantined rows are counted from the written data, so data loss shows up as a shortfall.
    A trip moved to another month's partition still counts toward `side_rows` of its source month. Rejected
    months report zero stored and quarantined rows, even if an earlier load left data behind.
    """
    lake = Lake(root)
    months = create_local_df(
        spark,
        [
            (
                report.folder,
                report.status,
                report.files,
                report.input_rows,
                report.corrupt_rows,
            )
            for report in LoadLedger(spark, root).reports().values()
        ],
        "folder string, status string, files bigint, input_rows bigint, corrupt_rows bigint",
    )
    relocated = read_quarantine(spark, lake.rehomed)
    quarantine_counts = _row_count_difference(
        read_quarantine(spark, lake.side).union(relocated),
        read_quarantine(spark, lake.withdrawn),
        "folder",
    )
    count_columns = {
        name: F.when(F.col("status") == "refused", 0).otherwise(F.zeroifnull(name))
        for name in ("stored_rows", "stored_days", "side_rows")
    }
    return (
        months.join(
            count_own_trips_by_month(read_store(spark, lake.processed), relocated),
            "folder",
            "left",
        )
        .join(
            quarantine_counts.withColumnRenamed("rows", "side_rows"), "folder", "left"
        )
        .withColumns(count_columns)
    )


def count_own_trips_by_month(store: DataFrame, relocated: DataFrame) -> DataFrame:
    """Count `stored_rows` and `stored_days` per landing `folder`, excluding trips relocated from other months."""
    daily_counts = _row_count_difference(store, relocated, "year", "month", "date")
    return daily_counts.groupBy(month_folder().alias("folder")).agg(
        F.sum("rows").alias("stored_rows"),
        F.count_if(F.col("rows") > 0).alias("stored_days"),
    )


def reload_corrected_months(
    spark: SparkSession, root: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Reload months whose files or rules changed since their last load, and return daily totals before and after.

    A month whose files were all removed is emptied. Unchanged months, and months with a file that lacks
    a required column, are left as they are. Only reloaded months are scanned twice.
    """
    store_path = Lake(root).processed
    before = materialize(
        _aggregate_by_day(read_store(spark, store_path)), "days-before"
    )
    reloaded = [
        report.folder
        for report in reload_changed_months(spark, root, rules)
        if report.status == "loaded"
    ]
    after = before.filter(~F.col("folder").isin(reloaded)).union(
        _aggregate_by_day(read_months(spark, store_path, reloaded))
    )
    return (
        before.alias("before")
        .join(after.alias("after"), "date", "full")
        .select(
            "date",
            F.zeroifnull("before.trips").alias("trips_before"),
            F.zeroifnull("after.trips").alias("trips_after"),
            F.col("before.revenue").alias("revenue_before"),
            F.col("after.revenue").alias("revenue_after"),
        )
    )


def reload_changed_months(
    spark: SparkSession, root: str, rules: TripRules = DEFAULT_RULES
) -> list[MonthReport]:
    """Reload the same months as `reload_corrected_months`, without the before/after comparison."""
    files_by_month = list_months(spark, root)
    changed_months = {
        folder: files_by_month.get(folder, [])
        for folder, report in LoadLedger(spark, root).reports().items()
        if not report.settles(files_by_month.get(folder, []), rules)
    }
    return _load_all(spark, root, changed_months, rules)


def publish_load_findings(
    spark: SparkSession,
    root: str,
    database: str,
    prefix: str = "",
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the backfill, register the store and load findings in the catalog, and summarize the findings table."""
    lake = Lake(root)
    backfill_months(spark, root, rules=rules)
    register_dataset(spark, lake.processed, database, prefix)
    return summarize_findings(
        spark, register_findings(spark, lake.findings, database, prefix)
    )


def _row_count_difference(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the row count of `left` minus that of `right` as `rows`, grouped by `keys`."""
    signed = left.select(*keys, F.lit(1).alias("sign")).union(
        right.select(*keys, F.lit(-1))
    )
    return signed.groupBy(*keys).agg(F.sum("sign").alias("rows"))


def _aggregate_by_day(store: DataFrame) -> DataFrame:
    by_day = store.filter(F.isnotnull("date")).groupBy(
        month_folder().alias("folder"), "date"
    )
    return by_day.agg(
        F.count("*").alias("trips"), sum_finite_revenue().alias("revenue")
    )


def _load_all(
    spark: SparkSession,
    root: str,
    months: Mapping[str, Sequence[LandedFile]],
    rules: TripRules,
) -> list[MonthReport]:
    reports = load_months(spark, root, months, rules)
    failures = [
        f"{report.folder}: {report.problem}"
        for report in reports
        if report.status == "failed"
    ]
    if failures:
        raise MonthsFailedError("\n".join(failures))
    return reports
