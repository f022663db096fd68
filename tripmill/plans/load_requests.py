"""Handle monthly load request events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.plans.backfill import count_own_trips_by_month
from tripmill.plans.monthly_load import load_months
from tripmill.sources.catalog import ensure_registered
from tripmill.sources.lake import Lake
from tripmill.sources.listing import list_months, month_folders
from tripmill.sources.store import month_folder, read_months
from tripmill.toolkit.frames import create_local_df

# Default year and month for events that omit them, such as the daily scheduled events.
DEFAULT_PERIOD = ("2024", "01")


def resolve_requests(
    requests: DataFrame, default_period: tuple[str, str] = DEFAULT_PERIOD
) -> DataFrame:
    """Resolve each JSON `payload` to a landing folder and return distinct `request_id` and `folder` pairs.

    The folder is null unless the payload is an object whose `year` and `month` are strings or absent.
    """
    payload, (default_year, default_month) = F.col("payload"), default_period
    event = F.from_json(
        payload,
        "year variant, month variant, _malformed string",
        {"columnNameOfCorruptRecord": "_malformed", "allowSingleQuotes": "false"},
    )

    def get_string_field(name: str, default: str) -> Column:
        value = F.col("event")[name]
        return F.when(value.isNull(), default).when(
            F.schema_of_variant(value) == "STRING", value.cast("string")
        )

    folder = F.concat(
        get_string_field("year", default_year),
        F.lit("/"),
        get_string_field("month", default_month),
    )
    is_valid_event = _is_single_json_object(payload) & F.isnull("event._malformed")
    return (
        requests.withColumn("event", event)
        .select("request_id", F.when(is_valid_event, folder).alias("folder"))
        .distinct()
    )


def serve_load_requests(
    requests: DataFrame,
    root: str,
    database: str,
    prefix: str = "",
    default_period: tuple[str, str] = DEFAULT_PERIOD,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Load each requested month once, register the store, and return the outcome of every request.

    `status` is `invalid`, `no_files`, `refused`, `loaded` or, after an unexpected error, `failed`. Failures
    are isolated per month. Payloads are only matched against existing month folders, and only the requested
    months are listed, read and counted. Rehomed trips count towards their source month's `side_rows`.
    """
    spark, lake = requests.sparkSession, Lake(root)
    resolved_df = resolve_requests(requests, default_period)
    requested_folders_df = (
        resolved_df.filter(F.col("folder").isin(month_folders(spark, root)))
        .select("folder")
        .distinct()
    )
    files_by_month = {}
    for (folder,) in sorted(requested_folders_df.collect()):
        files_by_month |= list_months(spark, root, folder)
    reports = load_months(spark, root, files_by_month, rules)
    loaded_reports = [report for report in reports if report.status == "loaded"]
    counts_by_month = {
        report.folder: (report.input_rows, report.corrupt_rows)
        for report in loaded_reports
    }
    outcomes_df = create_local_df(
        spark,
        [
            (
                report.folder,
                report.status,
                *counts_by_month.get(report.folder, (None, None)),
            )
            for report in reports
        ],
        "folder string, status string, input_rows bigint, corrupt_rows bigint",
    )

    store_df = spark.table(
        ensure_registered(
            spark, lake.processed, database, prefix, months=list(files_by_month)
        )
    )
    rehomed_df = read_months(spark, lake.rehomed, counts_by_month)
    stored_counts_df = count_own_trips_by_month(
        store_df.filter(month_folder().isin(list(counts_by_month))), rehomed_df
    )
    stored_rows = F.when(F.col("status") == "loaded", F.zeroifnull("stored_rows"))
    fallback_status = F.when(F.isnull("folder"), "invalid").otherwise("no_files")
    return (
        resolved_df.join(outcomes_df, "folder", "left")
        .join(stored_counts_df, "folder", "left")
        .select(
            "request_id",
            "folder",
            F.coalesce("status", fallback_status).alias("status"),
            "input_rows",
            "corrupt_rows",
            stored_rows.alias("stored_rows"),
            (F.col("input_rows") - stored_rows).alias("side_rows"),
        )
    )


def _is_single_json_object(text: Column) -> Column:
    """Check that `text` is exactly one JSON object.

    Spark's JSON functions ignore content after the first value, so the text is wrapped in an array to detect it.
    """

    def wrapped_array_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))

    return (
        F.json_object_keys(text).isNotNull()
        & (wrapped_array_length("]") == 1)
        & (wrapped_array_length(",0]") == 2)
    )
