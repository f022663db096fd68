"""Load a monthly landing folder and overwrite the corresponding month in the store."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.functions.text import is_non_blank, parse_number
from tripmill.functions.times import to_utc
from tripmill.operators.enrich import enrich_trips
from tripmill.operators.profile import profile_entries
from tripmill.plans.load_ledger import LoadLedger, MonthReport
from tripmill.plans.rehome import set_aside, with_rehomed_trips
from tripmill.schema import CORRUPT_RECORD, TRIP_COLUMNS, MissingColumnsError
from tripmill.sources.csv_lines import get_corrupt_records
from tripmill.sources.findings import replace_findings
from tripmill.sources.lake import Lake, parse_year_month
from tripmill.sources.landing import LandingReader
from tripmill.sources.listing import LandedFile, month_files
from tripmill.sources.side import is_in_folder_month
from tripmill.sources.store import enrich_by_day, overwrite_month
from tripmill.toolkit.balance import task_count
from tripmill.toolkit.journal import require_settled
from tripmill.toolkit.parallel import map_jobs
from tripmill.toolkit.scratch import Workspace

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 5
PREVIEW_CORRUPT_LINES = 20
# Maximum combined input size of the months that are loaded concurrently.
MAX_CONCURRENT_BYTES = 256 << 30


def load_month(
    spark: SparkSession,
    root: str,
    year: str,
    month: str,
    rules: TripRules = DEFAULT_RULES,
) -> MonthReport:
    """Validate, profile and enrich `landing/<year>/<month>`, and overwrite that month in the store.

    Every non-blank line is written to the store, or quarantined if its pickup time is missing or in
    another month. Invalid values never fail the load: they are flagged and counted, and corrupt lines
    are saved to the lake's findings dataset. If a file is empty or lacks a required column,
    `MissingColumnsError` is raised before any rows are read or written.
    """
    reader = LandingReader(
        spark, month_files(spark, root, year, month)
    ).require_columns()
    return _load(spark, root, f"{year}/{month}", reader, rules)


def load_months(
    spark: SparkSession,
    root: str,
    months: Mapping[str, Sequence[LandedFile]],
    rules: TripRules = DEFAULT_RULES,
) -> list[MonthReport]:
    """Load each listed month as in `load_month`. A month with no files is cleared.

    Schema rejections and failures are reported instead of raised. A rejected month's stored trips are left
    unchanged, but its input is still profiled and its findings saved so that all problems can be fixed together.
    """

    def load_or_report_failure(folder: str) -> MonthReport:
        try:
            return _try_load_month(
                spark, root, folder, LandingReader(spark, months[folder]), rules
            )
        except Exception as error:
            logger.exception("could not load %s", folder)
            return MonthReport.of(
                folder, months[folder], rules, "failed", problem=str(error)
            )

    max_month_bytes = max(
        (sum(file.size for file in files) for files in months.values()), default=0
    )
    return map_jobs(
        spark,
        load_or_report_failure,
        months,
        at_most=MAX_CONCURRENT_BYTES // max(max_month_bytes, 1),
    )


def _try_load_month(
    spark: SparkSession, root: str, folder: str, landed: LandingReader, rules: TripRules
) -> MonthReport:
    try:
        landed.require_columns()
    except MissingColumnsError as error:
        logger.warning("refused %s: %s", folder, error)
        with Workspace("load") as workspace:
            staged_df, report = _stage_month(workspace, folder, landed, rules)
            report = _write_findings(
                staged_df, replace(report, stored_rows=0, side_rows=0), root
            )
        return LoadLedger(spark, root).record(
            replace(report, status="refused", problem=str(error))
        )
    return _load(spark, root, folder, landed, rules)


def _load(
    spark: SparkSession, root: str, folder: str, landed: LandingReader, rules: TripRules
) -> MonthReport:
    lake = Lake(root)
    ledger = LoadLedger(spark, root)
    period = parse_year_month(folder)
    require_settled(spark, lake.processed)
    with Workspace("load") as workspace:
        staged_df, report = _stage_month(workspace, folder, landed, rules)
        ledger.record(report)

        def write_in_month_trips() -> None:
            in_month_df = enrich_by_day(staged_df.filter("in_month"), rules)
            overwrite_month(
                with_rehomed_trips(in_month_df, root, *period), lake.processed, *period
            )

        def write_quarantined_trips() -> None:
            quarantine_df = staged_df.filter(~F.col("in_month")).repartition(
                task_count(spark, report.side_rows)
            )
            set_aside(enrich_trips(quarantine_df, rules), root, folder)

        report = _write_findings(
            staged_df, report, root, write_in_month_trips, write_quarantined_trips
        )
    return ledger.record(replace(report, status="loaded"))


def _stage_month(
    workspace: Workspace, folder: str, landed: LandingReader, rules: TripRules
) -> tuple[DataFrame, MonthReport]:
    """Parse and fully materialize the input before the month is overwritten, collecting metrics in the same pass."""
    extra_columns = landed.extra_columns
    observation = Observation()
    in_month = is_in_folder_month(
        to_utc(F.col("pickup_datetime"), rules.source_zone), F.lit(folder)
    ).alias("in_month")
    source_file = F.when(F.isnotnull(CORRUPT_RECORD), F.col("file_name")).alias(
        "file_name"
    )
    parsed_df = landed.rows(extra_columns).select(
        *TRIP_COLUMNS, CORRUPT_RECORD, source_file, in_month, "extra_values"
    )
    metric_exprs = (
        profile_entries(parsed_df, TRIP_COLUMNS).alias("profile"),
        F.array(*map(_extra_column_counts, range(len(extra_columns))))
        .cast("array<array<bigint>>")
        .alias("extras"),
        F.count_if("in_month").alias("own"),
    )
    staged_df = workspace.materialize(
        parsed_df.observe(observation, *metric_exprs).drop("extra_values")
    )

    metrics = observation.get
    counts = {"rows": {}, "corrupt": {}, "nulls": {}, "nans": {}}
    for name, metric, value in metrics["profile"]:
        counts[metric][name] = value
    for name, (null_count, nan_count) in zip(
        extra_columns, metrics["extras"], strict=True
    ):
        counts["nulls"][name], counts["nans"][name] = null_count, nan_count
    return staged_df, MonthReport.of(
        folder,
        landed.files,
        rules,
        "started",
        input_rows=counts["rows"]["*"],
        corrupt_rows=counts["corrupt"]["*"],
        stored_rows=metrics["own"],
        side_rows=counts["rows"]["*"] - metrics["own"],
        nulls=counts["nulls"],
        nans=counts["nans"],
    )


def _extra_column_counts(number: int) -> Column:
    """Count an extra column's nulls and NaNs. NaNs are counted only if all non-blank values are numeric."""
    raw_value = F.col("extra_values")[number]
    is_numeric = (
        F.count_if(is_non_blank(raw_value) & parse_number(raw_value).isNull()) == 0
    )
    nan_count = F.when(
        is_numeric, F.count_if(F.isnan(parse_number(raw_value)))
    ).otherwise(0)
    return F.array(F.count(raw_value) - F.count_if(is_non_blank(raw_value)), nan_count)


def _write_findings(
    rows: DataFrame, report: MonthReport, root: str, *write_jobs: Callable[[], None]
) -> MonthReport:
    """Write the month's findings concurrently with `write_jobs`, then add sample rows to the report and log them."""
    extra_nulls, extra_nans = (
        {k: v for k, v in counts.items() if k not in TRIP_COLUMNS}
        for counts in (report.nulls, report.nans)
    )
    preview_df = rows.select(
        F.array(*(F.col(name).cast("string") for name in TRIP_COLUMNS))
    )
    jobs = [
        *write_jobs,
        partial(
            replace_findings,
            rows,
            extra_nulls,
            extra_nans,
            Lake(root).findings,
            report.folder,
        ),
        partial(preview_df.take, PREVIEW_ROWS),
        partial(
            get_corrupt_records(rows).select(CORRUPT_RECORD).take,
            min(report.corrupt_rows, PREVIEW_CORRUPT_LINES),
        ),
    ]
    *_, sample, corrupt_sample = map_jobs(rows.sparkSession, call, jobs)
    sample_rows = [dict(zip(TRIP_COLUMNS, values, strict=True)) for (values,) in sample]
    report = replace(
        report,
        sample_rows=sample_rows,
        corrupt_lines=[line for (line,) in corrupt_sample],
    )
    logger.info(
        "%s has %d rows, such as %s",
        report.folder,
        report.input_rows,
        report.sample_rows,
    )
    logger.info(
        "%s has %d corrupt lines, such as %s",
        report.folder,
        report.corrupt_rows,
        report.corrupt_lines,
    )
    return report
