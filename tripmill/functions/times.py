"""Date and time arithmetic on `timestamp_ntz` columns.

Nothing here depends on the session time zone. `date_format`, `date_trunc`, `unix_timestamp` and
`timestampdiff` are deliberately avoided: they convert their input through that zone, which shifts
timestamps that fall in a DST gap. `convert_timezone` is avoided because it resolves its time zones
for every row, which makes it three times as slow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES, TripRules

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
HOURS_PER_WEEK = 168
MONTHS_IN_CALENDAR = 12 * 9_999

# Meteorological seasons of the northern hemisphere, by month.
SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
}


def time_literal(text: str) -> Column:
    """Create a `timestamp_ntz` literal from a date or datetime string."""
    return F.lit(text).cast("timestamp_ntz")


def format_time(time: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds."""
    return F.substring_index(time.cast("string"), ".", 1)


def date_key(time: Column) -> Column:
    """Return the `yyyy-MM-dd` partition key for a timestamp."""
    return time.cast("date").cast("string")


def landing_month(time: Column) -> Column:
    """Return the expected `yyyy/MM` landing directory for a pickup timestamp."""
    return F.replace(F.substring_index(date_key(time), "-", 2), F.lit("-"), F.lit("/"))


def pickup_day() -> Column:
    """Return the date of `pickup_datetime`, aliased as `pickup_day`."""
    return F.col("pickup_datetime").cast("date").alias("pickup_day")


def season(time: Column) -> Column:
    """Return the season name, or null if the timestamp is null."""
    season_by_month = {
        month: name for name, months in SEASONS.items() for month in months
    }
    return F.get(
        F.lit([season_by_month[month] for month in range(1, 13)]), F.month(time) - 1
    )


def to_utc(time: Column, zone: str) -> Column:
    """Convert a local timestamp in `zone` to UTC.

    Ambiguous times resolve to the earlier instant. Times in a DST gap use the offset before the transition.
    """
    return (
        time
        if zone == "UTC"
        else from_instant(F.to_utc_timestamp(to_instant(time), zone))
    )


def to_local(time: Column, zone: str) -> Column:
    """Convert a UTC timestamp to local time in `zone`, accounting for DST."""
    return (
        time
        if zone == "UTC"
        else from_instant(F.from_utc_timestamp(to_instant(time), zone))
    )


def to_instant(time: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to the time-zone-aware `timestamp` type that watermarks require."""
    microsecond = F.expr("INTERVAL '0.000001' SECOND")
    return F.timestamp_micros(
        F.call_function("div", time - time_literal("1970-01-01"), microsecond)
    )


def from_instant(instant: Column) -> Column:
    """Convert a `timestamp` to a UTC `timestamp_ntz`. Inverse of `to_instant`."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), time_literal("1970-01-01")
    )


def whole_seconds(time: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return F.timestamp_add(
        "MICROSECOND", -F.pmod(F.unix_micros(to_instant(time)), F.lit(1_000_000)), time
    )


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, truncated toward zero."""
    return (end - start).cast("long")


def trip_seconds() -> Column:
    """Return the whole seconds from `pickup_datetime` to `dropoff_datetime`."""
    return elapsed_seconds(F.col("pickup_datetime"), F.col("dropoff_datetime"))


def trip_duration(
    pickup: Column, dropoff: Column, rules: TripRules = DEFAULT_RULES
) -> Column:
    """Return the duration in minutes to two decimal places, or null if it is outside the valid range."""
    seconds = elapsed_seconds(pickup, dropoff)
    # Whole seconds never fall halfway between hundredths of a minute, so rounding ties cannot occur.
    minutes = F.rint(seconds * 100 / 60) / 100
    return F.when(seconds.between(rules.min_seconds, rules.max_seconds), minutes)


def second_of_day(time: Column) -> Column:
    """Return the whole seconds since midnight."""
    return elapsed_seconds(time.cast("date").cast("timestamp_ntz"), time)


def hour_number(time: Column) -> Column:
    """Return the wall-clock hours since the Unix epoch, so consecutive hours differ by one."""
    return F.unix_date(time.cast("date")).cast("long") * 24 + F.hour(time)


def hour_start(hour_index: Column) -> Column:
    """Convert an `hour_number` to the timestamp at the start of that hour."""
    return F.timestamp_add("HOUR", hour_index, time_literal("1970-01-01"))


def month_number(time: Column) -> Column:
    """Return the months since year zero, so consecutive months differ by one."""
    return F.year(time) * 12 + F.month(time) - 1


def year_month(month_index: Column) -> list[Column]:
    """Split a `month_number` into `year` and `month` columns."""
    return [
        F.floor(month_index / 12).cast("int").alias("year"),
        (F.pmod(month_index, F.lit(12)) + 1).alias("month"),
    ]
