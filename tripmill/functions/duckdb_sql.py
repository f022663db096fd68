"""DuckDB SQL equivalents of the column expressions, shared by the other `duckdb_sql` modules.

Those modules are reference implementations of each query, written for clarity rather than scale. They
share no code with the Spark implementations, so tests can cross-check the two.
"""

TIMESTAMP_COLUMNS = ["pickup_datetime", "dropoff_datetime"]
NUMERIC_COLUMNS = [
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
]
COLUMNS = TIMESTAMP_COLUMNS + NUMERIC_COLUMNS
COLUMN_LIST = ", ".join(COLUMNS)

_TIME_OF_DAY = r"([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"
_DATE = r"\d{4}-\d\d?-\d\d?"


def parse_number(text: str) -> str:
    pattern = r"(?i)[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|[+-]?inf(inity)?"
    trimmed = f"trim({text}, ' ')"
    return f"(CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN try_cast({trimmed} AS DOUBLE) END)"


def _parse_timestamp_matching(text: str, pattern: str) -> str:
    is_timestamp = (
        f"regexp_full_match({text}, '{pattern}') AND NOT starts_with({text}, '0000')"
    )
    return f"(CASE WHEN {is_timestamp} THEN try_cast({text} AS TIMESTAMP) END)"


def parse_timestamp(text: str) -> str:
    return _parse_timestamp_matching(
        f"trim({text}, ' ')", rf"{_DATE}([ T]{_TIME_OF_DAY}(\.\d+)?)?"
    )


def parse_timestamp_strict(text: str) -> str:
    return _parse_timestamp_matching(text, f"{_DATE} {_TIME_OF_DAY}")


def parse_column(name: str, text: str) -> str:
    return parse_timestamp(text) if name in TIMESTAMP_COLUMNS else parse_number(text)


def cast_staging_column(name: str) -> str:
    value = parse_column(name, name)
    return (
        f"try_cast(round_even({value}, 0) AS INTEGER)"
        if name == "passenger_count"
        else value
    )


def truncate_to_int(value: str) -> str:
    return f"try_cast(trunc({value}) AS INTEGER)"


def within(value: str, low: float, high: float) -> str:
    """Build an inclusive range check that is false for null and non-finite values.

    Parquet statistics exclude NaN, so without `isfinite` DuckDB may optimize the predicate to always true.
    """
    return f"coalesce(isfinite({value}) AND {value} BETWEEN {low} AND {high}, false)"


def round_hundredths(value: str) -> str:
    rounded = f"round(({value})::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE"
    is_near_zero = within(value, -0.001, 0.001)
    fits_decimal = within(value, -1e15, 1e15)
    return f"(CASE WHEN {is_near_zero} THEN 0 WHEN {fits_decimal} THEN {rounded} ELSE {value} END)"


def elapsed_seconds(
    start: str = "pickup_datetime", end: str = "dropoff_datetime"
) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) // 1000000)"


def format_time(value: str) -> str:
    return f"strftime({value}, '%Y-%m-%d %H:%M:%S')"


def to_local(value: str) -> str:
    return f"timezone('America/New_York', timezone('UTC', {value}))"


def season(value: str) -> str:
    return f"['Winter', 'Spring', 'Summer', 'Fall'][month({value}) % 12 // 3 + 1]"


def in_bounding_box(latitude: str, longitude: str) -> str:
    return f"({within(latitude, 40.4, 41.0)} AND {within(longitude, -74.3, -73.7)})"


def in_amount_range(amount: str) -> str:
    return within(amount, 0, 10000)


def cell(
    end: str, y_alias: str = "cell_y", x_alias: str = "cell_x", per_degree: int = 100
) -> str:
    return (
        f"floor({end}_latitude * {per_degree})::INTEGER AS {y_alias}, "
        f"floor({end}_longitude * {per_degree})::INTEGER AS {x_alias}"
    )


def discrete_percentile(value: str, numerator: int, denominator: int) -> str:
    """Build an aggregate for the nearest-rank percentile at `numerator / denominator`, ignoring nulls."""
    position = f"(count({value}) * {numerator} + {denominator - 1}) // {denominator}"
    return f"list({value} ORDER BY {value} NULLS LAST)[{position}]"


PICKUP_IN_BOX = in_bounding_box("pickup_latitude", "pickup_longitude")
DROPOFF_IN_BOX = in_bounding_box("dropoff_latitude", "dropoff_longitude")
BOTH_IN_BOX = f"({PICKUP_IN_BOX} AND {DROPOFF_IN_BOX})"
TRIP_SECONDS = elapsed_seconds()
DURATION_IS_VALID = f"coalesce({TRIP_SECONDS} BETWEEN 6 AND 86400, false)"
FARE_IS_VALID = in_amount_range(round_hundredths("fare_amount"))
REVENUE = "sum(total_amount) FILTER (isfinite(total_amount))"
ROUTE = f"{cell('pickup', 'from_y', 'from_x')}, {cell('dropoff', 'to_y', 'to_x')}"
TIME_PAIR = (
    f"{format_time('pickup_datetime')} || '_' || {format_time('dropoff_datetime')}"
)
