"""DuckDB SQL equivalents of the trip transformations."""

from tripmill.functions import duckdb_sql as sql

ENRICHED_VALUES = f"""
    'trip_' || left(md5({sql.TIME_PAIR}), 8) AS trip_id,
    pickup_datetime AS pickup_time_utc,
    {sql.format_time(sql.to_local("pickup_datetime"))} AS pickup_time_local,
    dropoff_datetime AS dropoff_time_utc,
    {sql.format_time(sql.to_local("dropoff_datetime"))} AS dropoff_time_local,
    CASE WHEN {sql.DURATION_IS_VALID} THEN round({sql.TRIP_SECONDS} / 60, 2) END AS trip_duration_minutes,
    pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude, passenger_count,
    {sql.round_hundredths("trip_distance")} AS trip_distance_miles,
    {sql.round_hundredths("fare_amount")} AS fare_amount,
    {sql.round_hundredths("tip_amount")} AS tip_amount,
    {sql.round_hundredths("total_amount")} AS total_amount,
    hour(pickup_datetime)::INTEGER AS pickup_hour,
    dayofweek(pickup_datetime)::INTEGER + 1 AS pickup_day_of_week,
    {sql.season("pickup_datetime")} AS season,
    year(pickup_datetime)::INTEGER AS year,
    month(pickup_datetime)::INTEGER AS month,
    strftime(pickup_datetime, '%Y-%m-%d') AS date,
    {sql.BOTH_IN_BOX} AS is_valid_coordinates,
    {sql.FARE_IS_VALID} AS is_valid_fare
"""

ENRICHED_TRIPS = f"SELECT {ENRICHED_VALUES} FROM trips"

ENRICHED_TEXT_TRIPS = f"""
WITH typed AS (
    SELECT {", ".join(f"{sql.parse_column(name, 'given.' + name)} AS {name}" for name in sql.COLUMNS)},
           given.pickup_datetime || '_' || given.dropoff_datetime AS written_times,
           {sql.parse_timestamp_strict("given.pickup_datetime")} IS NOT NULL AS full_pickup,
           {sql.parse_timestamp_strict("given.dropoff_datetime")} IS NOT NULL AS full_dropoff
    FROM trip_texts given
)
SELECT * EXCLUDE (written_times, full_pickup, full_dropoff) REPLACE (
    'trip_' || left(md5(written_times), 8) AS trip_id, {sql.truncate_to_int("passenger_count")} AS passenger_count,
    CASE WHEN full_pickup AND full_dropoff THEN trip_duration_minutes END AS trip_duration_minutes,
    CASE WHEN full_pickup THEN season END AS season)
FROM (SELECT {ENRICHED_VALUES}, written_times, full_pickup, full_dropoff FROM typed)
"""

MART_VALUES = """
    pickup_datetime::DATE AS pickup_day, count(*) AS total_trips, sum(total_amount) AS total_revenue,
    avg(trip_distance) AS avg_distance, avg(passenger_count) AS avg_passengers
"""

DAILY_REVENUE = f"SELECT {MART_VALUES} FROM trips GROUP BY 1 ORDER BY 1 NULLS LAST"

STAGED_TRIPS = f"SELECT {', '.join(f'{sql.cast_staging_column(name)} AS {name}' for name in sql.COLUMNS)} FROM trip_texts"

TEXT_TIME_RULES = f"""
WITH parsed AS (
    SELECT pickup_datetime, dropoff_datetime,
           'trip_' || left(md5(pickup_datetime || '_' || dropoff_datetime), 8) AS trip_id,
           {sql.parse_timestamp_strict("pickup_datetime")} AS pickup_time,
           {sql.parse_timestamp_strict("dropoff_datetime")} AS dropoff_time
    FROM trip_texts
), timed AS (SELECT *, {sql.elapsed_seconds("pickup_time", "dropoff_time")} AS elapsed FROM parsed)
SELECT * EXCLUDE (elapsed),
       CASE WHEN elapsed BETWEEN 6 AND 86400 THEN round(elapsed / 60, 2) END AS trip_duration_minutes,
       {sql.season("pickup_time")} AS season
FROM timed
"""

TEXT_VALUE_RULES = f"""
WITH numbers AS (
    SELECT pickup_datetime, fare_amount AS fare_text, passenger_count AS passenger_text,
           {", ".join(f"{sql.parse_number(name)} AS {name}" for name in sql.NUMERIC_COLUMNS)}
    FROM trip_texts
)
SELECT pickup_datetime, fare_text, passenger_text,
       {sql.PICKUP_IN_BOX} AS pickup_in_bounds, {sql.DROPOFF_IN_BOX} AS dropoff_in_bounds,
       {sql.BOTH_IN_BOX} AS is_valid_coordinates,
       {sql.in_amount_range("fare_amount")} AS fare_in_range, {sql.FARE_IS_VALID} AS is_valid_fare,
       {sql.truncate_to_int("passenger_count")} AS passenger_count
FROM numbers
"""


def _matches_utc_offset_sql(time: str, hours_behind: int) -> str:
    return f"({sql.to_local(f'{time} + INTERVAL {hours_behind} HOUR')} = {time})"


def _to_utc_sql(time: str) -> str:
    return f"{time} + to_hours(CASE WHEN {_matches_utc_offset_sql(time, 4)} THEN 4 ELSE 5 END)"


LOCAL_TIMES_IN_UTC = f"""
WITH converted AS (
    SELECT pickup_datetime, dropoff_datetime,
           {_to_utc_sql("pickup_datetime")} AS pickup_time_utc, {_to_utc_sql("dropoff_datetime")} AS dropoff_time_utc,
           {_matches_utc_offset_sql("pickup_datetime", 4)}::INTEGER + {_matches_utc_offset_sql("pickup_datetime", 5)}::INTEGER AS moments
    FROM trips
)
SELECT * EXCLUDE (moments), ['skipped', 'normal', 'repeated'][moments + 1] AS pickup_kind,
       {sql.TRIP_SECONDS} AS clock_seconds, {sql.elapsed_seconds("pickup_time_utc", "dropoff_time_utc")} AS elapsed_seconds
FROM converted
"""

NULL_COUNTS = f"""
SELECT {", ".join(f"count(*) - count({name}) AS {name}" for name in [*sql.COLUMNS, "folder", "landed_at"])}
FROM trips
"""

NAN_COUNTS = f"""
SELECT {", ".join(f"count(*) FILTER (isnan({name}::DOUBLE)) AS {name}_nan" for name in sql.NUMERIC_COLUMNS)}
FROM trips
"""
