"""DuckDB SQL equivalents of the audit queries."""

from tripmill.functions import duckdb_sql as sql
from tripmill.sources.duckdb_sql import CURRENT_LINES, FILE_HEADERS

_METRICS = [
    ("*", "rows", "true"),
    ("*", "corrupt", "corrupt_record IS NOT NULL"),
    *((name, "nulls", f"{name} IS NULL") for name in sql.COLUMNS),
    *((name, "nans", f"isnan({name}::DOUBLE)") for name in sql.NUMERIC_COLUMNS),
]

QUALITY_REPORT = f"WITH parsed AS MATERIALIZED ({CURRENT_LINES}) " + " UNION ALL ".join(
    f"""SELECT folder, '{name}' AS column_name, '{metric}' AS metric, count(*) FILTER ({condition}) AS value
        FROM parsed GROUP BY folder"""
    for name, metric, condition in _METRICS
)

ROW_COUNTS = f"""
SELECT count(*) AS input_rows, count(corrupt_record) AS corrupt_rows, count(*) AS output_rows FROM ({CURRENT_LINES})
"""

REQUIRED_COLUMN_CHECK = f"""
SELECT file_id, folder, file_name,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(array_to_string([name FOR name IN names IF NOT list_contains({sql.COLUMNS}, name)], ','), '')
           AS extra_columns,
       len(missing) = 0 AS accepted,
       (SELECT count(*) FROM landing_lines WHERE file_id = file.file_id AND trim(line, ' ') <> '') AS data_lines
FROM ({FILE_HEADERS}) file
"""

CORRUPT_LINES = f"""
SELECT file_id, line_no, folder, file_name,
       CASE WHEN line = header THEN 'repeated_header'
            WHEN len(fields) < len(names) THEN 'too_few_fields'
            WHEN len(fields) > len(names) THEN 'too_many_fields'
            ELSE 'bad_value' END AS reason,
       CASE WHEN reason = 'bad_value' THEN bad END AS bad_columns, line
FROM ({CURRENT_LINES})
WHERE corrupt_record IS NOT NULL
"""

DETECTED_TYPES = f"""
WITH header_columns AS (
    SELECT file_id, generate_subscripts(names, 1) AS ordinal, unnest(names) AS column_name
    FROM ({FILE_HEADERS}) WHERE replaced_at IS NULL
), cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS ordinal, trim(unnest(fields), ' ') AS cell
    FROM ({CURRENT_LINES}) WHERE len(fields) = len(names)
), filled AS (SELECT *, regexp_full_match(cell, '[+-]?[0-9]+') AS is_whole FROM cells WHERE cell <> '')
SELECT file_id, ordinal::INTEGER AS ordinal, column_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(is_whole AND try_cast(cell AS INTEGER) IS NOT NULL) THEN 'int'
            WHEN bool_and(is_whole AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and({sql.parse_number("cell")} IS NOT NULL) THEN 'double'
            WHEN bool_and({sql.parse_timestamp("cell")} IS NOT NULL) THEN 'timestamp'
            ELSE 'string' END AS detected_type,
       count(cell) AS filled_values
FROM header_columns LEFT JOIN filled USING (file_id, ordinal)
GROUP BY 1, 2, 3
"""

LANDING_PREVIEW = f"""
SELECT folder, kind,
       (row_number() OVER (PARTITION BY folder, kind ORDER BY landed_at, file_id, line_no))::INTEGER AS ordinal,
       file_id, line_no, {sql.COLUMN_LIST}, line
FROM ({CURRENT_LINES})
JOIN (VALUES ('first', 5), ('corrupt', 20)) kinds(kind, shown) ON kind = 'first' OR corrupt_record IS NOT NULL
QUALIFY ordinal <= shown
"""

FILE_VERSION_DIFF = """
WITH versions AS (
    SELECT *, lead(file_id) OVER later AS next_file_id, lead(header) OVER later <> header AS header_changed
    FROM landing_files
    WINDOW later AS (PARTITION BY folder, file_name ORDER BY landed_at, file_id)
), texts AS (SELECT file_id AS owner, line, count(*) AS copies FROM landing_lines GROUP BY ALL),
compared AS (
    SELECT *, (SELECT coalesce(sum(least(earlier.copies, later.copies)), 0)::BIGINT
               FROM texts earlier JOIN texts later USING (line)
               WHERE earlier.owner = file_id AND later.owner = next_file_id) AS kept_lines
    FROM versions WHERE replaced_at IS NOT NULL
)
SELECT file_id, next_file_id, folder, file_name, kept_lines,
       (SELECT count(*) FROM landing_lines WHERE file_id = compared.file_id) - kept_lines AS removed_lines,
       (SELECT count(*) FROM landing_lines WHERE file_id = next_file_id) - kept_lines AS added_lines,
       header_changed
FROM compared
"""

CAST_FAILURES = " UNION ALL ".join(f"""(WITH failures AS (
             SELECT {name} AS failure FROM trip_texts WHERE trim({name}, ' ') <> '' AND {sql.cast_staging_column(name)} IS NULL
         )
         SELECT '{name}' AS column_name, count(*) FILTER (coalesce(trim({name}, ' '), '') = '') AS empty_values,
                count({sql.cast_staging_column(name)}) AS cast_values, (SELECT count(*) FROM failures) AS failed_values,
                (SELECT count(DISTINCT failure) FROM failures) AS distinct_failures,
                (SELECT failure FROM failures GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_failure,
                NOT EXISTS (FROM failures) AS strict_ok
         FROM trip_texts)""" for name in sql.COLUMNS)

ROUNDING_DIFFERENCES = f"""
WITH readings AS (
    SELECT {sql.parse_timestamp("pickup_datetime")}::DATE AS pickup_day,
           CASE WHEN isfinite({sql.parse_number("total_amount")}) THEN {sql.parse_number("total_amount")} END AS total,
           {sql.cast_staging_column("passenger_count")} AS rounded_party, {sql.truncate_to_int(sql.parse_number("passenger_count"))} AS cut_party
    FROM trip_texts
)
SELECT pickup_day, count(*) AS trips, sum(total) AS mart_revenue,
       sum({sql.round_hundredths("total")}) AS processed_revenue,
       sum(rounded_party)::BIGINT AS mart_passengers, sum(cut_party)::BIGINT AS processed_passengers,
       count(*) FILTER (total <> {sql.round_hundredths("total")}) AS amount_mismatches,
       count(*) FILTER (rounded_party <> cut_party) AS passenger_mismatches
FROM readings
GROUP BY 1
"""

DAILY_VALIDITY = f"""
SELECT pickup_datetime::DATE AS pickup_day, count(*) AS trips,
       count(*) FILTER (NOT {sql.PICKUP_IN_BOX}) AS bad_pickup_place,
       count(*) FILTER (NOT {sql.DROPOFF_IN_BOX}) AS bad_dropoff_place,
       count(*) FILTER (NOT {sql.FARE_IS_VALID}) AS bad_fare,
       count(*) FILTER ({sql.TRIP_SECONDS} IS NULL) AS missing_time,
       count(*) FILTER ({sql.TRIP_SECONDS} <= 0) AS not_after,
       count(*) FILTER ({sql.TRIP_SECONDS} BETWEEN 1 AND 5) AS too_short,
       count(*) FILTER ({sql.TRIP_SECONDS} > 86400) AS too_long,
       count(*) FILTER ({sql.BOTH_IN_BOX} AND {sql.FARE_IS_VALID} AND {sql.DURATION_IS_VALID}) AS clean_trips,
       clean_trips / count(*) AS clean_share
FROM trips
GROUP BY 1
"""

IMPLAUSIBLE_DISTANCES = f"""
WITH measured AS MATERIALIZED (
    SELECT pickup_datetime, dropoff_datetime, pickup_latitude, pickup_longitude,
           dropoff_latitude, dropoff_longitude, trip_distance,
           2 * 3958.8 * asin(sqrt(
               sin(radians(dropoff_latitude - pickup_latitude) / 2) ** 2
               + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
                 * sin(radians(dropoff_longitude - pickup_longitude) / 2) ** 2)) AS straight_miles
    FROM trips WHERE isfinite(trip_distance) AND {sql.BOTH_IN_BOX}
)
SELECT *, CASE WHEN trip_distance < straight_miles - 0.1 THEN 'too_short' ELSE 'too_long' END AS reason
FROM measured
WHERE trip_distance NOT BETWEEN straight_miles - 0.1 AND 3 * straight_miles + 1
"""

FARE_OUTLIERS = f"""
WITH priced AS (
    SELECT pickup_datetime, dropoff_datetime, trip_distance, fare_amount,
           least(floor(trip_distance), 30)::INTEGER AS mile_band
    FROM trips WHERE {sql.in_amount_range("fare_amount")} AND isfinite(trip_distance) AND trip_distance > 0
), quartiles AS (
    SELECT mile_band, {sql.discrete_percentile("fare_amount", 1, 4)} AS q1, {sql.discrete_percentile("fare_amount", 3, 4)} AS q3
    FROM priced GROUP BY 1
)
SELECT *, CASE WHEN fare_amount < q1 THEN 'low' ELSE 'high' END AS side
FROM priced JOIN quartiles USING (mile_band)
WHERE fare_amount NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
"""

MONTHLY_FARE_DRIFT = f"""
WITH fares AS (
    SELECT date_trunc('month', pickup_datetime) AS period, fare_amount AS fare
    FROM trips WHERE pickup_datetime IS NOT NULL AND {sql.in_amount_range("fare_amount")}
), pooled AS (
    SELECT period, fare, true AS own FROM fares
    UNION ALL SELECT period + INTERVAL 1 MONTH, fare, false FROM fares
), shares AS (
    SELECT *, count(*) FILTER (own) OVER so_far / count(*) FILTER (own) OVER whole
              - count(*) FILTER (NOT own) OVER so_far / count(*) FILTER (NOT own) OVER whole AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY period), so_far AS (PARTITION BY period ORDER BY fare)
)
SELECT year(period)::INTEGER AS year, month(period)::INTEGER AS month,
       count(*) FILTER (own) AS trips, count(*) FILTER (NOT own) AS previous_trips,
       avg(fare) FILTER (own) AS mean_fare, avg(fare) FILTER (NOT own) AS previous_mean_fare,
       max(abs(gap)) AS ks_distance
FROM shares
GROUP BY period
HAVING bool_or(own) AND bool_or(NOT own)
"""

TRIP_ID_COLLISIONS = f"""
WITH hashed AS (SELECT *, {sql.TIME_PAIR} AS time_pair FROM trips)
SELECT 'trip_' || left(md5(time_pair), 8) AS trip_id, count(*) AS trips,
       count(DISTINCT time_pair) AS time_pairs, count(DISTINCT ({sql.COLUMN_LIST})) AS distinct_trips,
       count(DISTINCT left(md5(time_pair), 16)) AS wide_ids,
       CASE WHEN time_pairs > 1 THEN 'hash' WHEN distinct_trips > 1 THEN 'same_times' ELSE 'repeat' END AS cause
FROM hashed
WHERE time_pair IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
"""

DUPLICATE_TRIPS = f"""
SELECT {sql.COLUMN_LIST}, count(*) AS copies, count(DISTINCT landed_at) AS deliveries,
       count(DISTINCT folder) AS folders, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       CASE WHEN isfinite(total_amount) THEN (count(*) - 1) * total_amount END AS excess_revenue
FROM trips
GROUP BY {sql.COLUMN_LIST}
HAVING count(*) > 1
"""

MATCHED_REFUNDS = """
WITH booked AS (
    SELECT pickup_datetime, dropoff_datetime, total_amount, abs(total_amount) AS amount, landed_at,
           row_number() OVER (PARTITION BY pickup_datetime, dropoff_datetime, total_amount ORDER BY landed_at)
               AS turn
    FROM trips WHERE isfinite(total_amount)
)
SELECT pickup_datetime, dropoff_datetime, refund.total_amount, refund.landed_at AS refund_landed_at,
       charge.landed_at AS charge_landed_at, charge.landed_at IS NOT NULL AS matched
FROM (FROM booked WHERE total_amount < 0) refund
LEFT JOIN (FROM booked WHERE total_amount > 0) charge USING (pickup_datetime, dropoff_datetime, amount, turn)
"""

LANDING_LATENESS = f"""
WITH delays AS (
    SELECT *, {sql.elapsed_seconds(end="landed_at")} AS delay, CASE WHEN delay >= 0 THEN delay END AS wait FROM trips
)
SELECT folder, count(*) AS trips, count(*) - count(pickup_datetime) AS null_pickups,
       count(*) FILTER (strftime(pickup_datetime, '%Y/%m') <> folder) AS stray_trips,
       count(*) FILTER (delay < 0) AS future_trips, count(*) FILTER (delay > 86400) AS late_trips,
       {sql.discrete_percentile("wait", 1, 2)} AS median_delay_seconds, {sql.discrete_percentile("wait", 99, 100)} AS p99_delay_seconds,
       max(wait) AS max_delay_seconds
FROM delays
GROUP BY 1
"""

COVERAGE_GAPS = """
WITH busy AS (
    SELECT date_trunc('hour', pickup_datetime) AS start, count(*) AS pickups
    FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1
), gaps AS (
    SELECT start + INTERVAL 1 HOUR AS gap_start, lead(start) OVER (ORDER BY start) AS gap_end,
           pickups AS trips_before, lead(pickups) OVER (ORDER BY start) AS trips_after, start
    FROM busy
)
SELECT gap_start, gap_end, date_diff('hour', gap_start, gap_end) AS empty_hours,
       greatest(gap_end::DATE - start::DATE - 1, 0) AS empty_days, trips_before, trips_after
FROM gaps
WHERE gap_end > gap_start
"""

DAILY_VOLUME_ANOMALIES = """
WITH counts AS (
    SELECT pickup_datetime::DATE AS counted_day, count(*) AS pickups
    FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1
), dates AS (SELECT DISTINCT counted_day + unnest([0, 7, 14, 21, 28]) AS pickup_day FROM counts),
history AS (
    SELECT pickup_day, coalesce(max(pickups) FILTER (back = 0), 0) AS trips,
           median(coalesce(pickups, 0)::DOUBLE) FILTER (back > 0) AS baseline
    FROM (SELECT pickup_day, unnest([0, 7, 14, 21, 28]) AS back FROM dates)
    LEFT JOIN counts ON counted_day = pickup_day - back
    GROUP BY 1
)
SELECT *, trips / nullif(baseline, 0) AS ratio,
       CASE WHEN baseline = 0 THEN 'no_baseline' WHEN ratio > 2 THEN 'high' WHEN ratio < 0.5 THEN 'low'
            ELSE 'normal' END AS status
FROM history
WHERE trips > 0
   OR (baseline > 0 AND pickup_day < (SELECT max(pickup_day) FROM history WHERE trips > 0 AND baseline > 0))
"""
