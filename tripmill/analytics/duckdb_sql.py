"""DuckDB reference queries for the reports and for the exact values that the sketches estimate."""

from tripmill.functions import duckdb_sql as sql

PERIOD_ROLLUP = " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, {period} AS period, count(*) AS trips,
               count(DISTINCT pickup_datetime::DATE) AS active_days, {sql.REVENUE} AS revenue,
               avg({sql.TRIP_SECONDS} / 60) FILTER ({sql.DURATION_IS_VALID}) AS avg_duration_minutes
        FROM trips WHERE pickup_datetime IS NOT NULL {"" if grain == "all" else "GROUP BY 2"}"""
    for grain, period in [
        ("day", "strftime(pickup_datetime, '%Y-%m-%d')"),
        ("month", "strftime(pickup_datetime, '%Y-%m')"),
        ("year", "strftime(pickup_datetime, '%Y')"),
        ("all", "'all'"),
    ]
)

MONTHLY_TRENDS = f"""
WITH totals AS (
    SELECT date_trunc('month', pickup_datetime) AS start, count(*) AS trips, {sql.REVENUE} AS revenue
    FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1
)
SELECT year(own.start)::INTEGER AS year, month(own.start)::INTEGER AS month, own.trips, own.revenue,
       own.trips / month_before.trips AS trips_vs_previous_month,
       own.revenue / nullif(month_before.revenue, 0) AS revenue_vs_previous_month,
       own.trips / year_before.trips AS trips_vs_previous_year,
       own.revenue / nullif(year_before.revenue, 0) AS revenue_vs_previous_year,
       sum(own.revenue) OVER (PARTITION BY year(own.start) ORDER BY own.start) AS revenue_year_to_date
FROM totals own
LEFT JOIN totals month_before ON month_before.start = own.start - INTERVAL 1 MONTH
LEFT JOIN totals year_before ON year_before.start = own.start - INTERVAL 1 YEAR
"""

ROLLING_DAILY_REVENUE = f"""
WITH totals AS (
    SELECT pickup_datetime::DATE AS pickup_day, count(*) AS trips, {sql.REVENUE} AS revenue
    FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1
)
SELECT *, (sum(trips) OVER one_week)::BIGINT AS trips_7d, sum(revenue) OVER one_week AS revenue_7d,
       (sum(trips) OVER four_weeks)::BIGINT AS trips_28d, sum(revenue) OVER four_weeks AS revenue_28d,
       (rank() OVER (PARTITION BY date_trunc('month', pickup_day) ORDER BY trips DESC))::INTEGER
           AS trips_rank_in_month
FROM totals
WINDOW one_week AS (ORDER BY pickup_day RANGE INTERVAL 6 DAY PRECEDING),
       four_weeks AS (ORDER BY pickup_day RANGE INTERVAL 27 DAY PRECEDING)
"""

LOCAL_DAY_REVENUE = f"""
WITH totals AS (
    SELECT local_day, count(*) AS trips, {sql.REVENUE} AS revenue,
           count(*) FILTER (pickup_datetime::DATE <> local_day) AS shifted_trips,
           epoch(timezone('America/New_York', (local_day + 1)::TIMESTAMP))
           - epoch(timezone('America/New_York', local_day::TIMESTAMP)) AS length
    FROM (SELECT *, {sql.to_local("pickup_datetime")}::DATE AS local_day FROM trips)
    WHERE local_day IS NOT NULL
    GROUP BY 1
)
SELECT local_day, trips, revenue, (length / 3600)::INTEGER AS hours_in_day,
       trips / hours_in_day AS trips_per_hour, shifted_trips
FROM totals
"""

SEASON_PASSENGER_SUMMARY = f"""
WITH priced AS (
    SELECT coalesce({sql.season("pickup_datetime")}, 'unknown') AS part_of_year,
           coalesce(passenger_count::VARCHAR, 'unknown') AS party, fare_amount, tip_amount
    FROM trips WHERE {sql.in_amount_range("fare_amount")} AND {sql.in_amount_range("tip_amount")}
)
SELECT coalesce(part_of_year, 'all') AS season, coalesce(party, 'all') AS passengers, count(*) AS trips,
       avg(fare_amount) AS avg_fare, avg((tip_amount > 0)::INTEGER) AS tipped_share,
       sum(tip_amount) / nullif(sum(fare_amount), 0) AS tip_rate
FROM priced
GROUP BY CUBE (part_of_year, party)
"""

HOUR_WEEKDAY_PROFILE = f"""
WITH slotted AS (
    SELECT dayofweek(pickup_datetime) * 24 + hour(pickup_datetime) AS slot, trip_distance,
           CASE WHEN {sql.DURATION_IS_VALID} AND isfinite(trip_distance) AND trip_distance > 0 THEN {sql.TRIP_SECONDS} END
               AS elapsed
    FROM trips WHERE pickup_datetime IS NOT NULL
)
SELECT (hour_of_week // 24 + 1)::INTEGER AS pickup_day_of_week, (hour_of_week % 24)::INTEGER AS pickup_hour,
       count(slot) AS trips, count(slot) / (SELECT nullif(count(*), 0) FROM slotted) AS trip_share,
       count(elapsed) AS timed_trips, median(elapsed / 60) AS median_duration_minutes,
       median(trip_distance * 3600 / elapsed) AS median_mph
FROM range(168) week(hour_of_week) LEFT JOIN slotted ON slot = hour_of_week
GROUP BY hour_of_week
"""

TOP_PICKUP_CELLS = f"""
WITH cells AS (
    SELECT hour(pickup_datetime)::INTEGER AS pickup_hour, {sql.cell("pickup")},
           count(*) AS trips, {sql.REVENUE} AS revenue
    FROM trips WHERE pickup_datetime IS NOT NULL AND {sql.PICKUP_IN_BOX} GROUP BY 1, 2, 3
)
SELECT pickup_hour,
       (row_number() OVER (PARTITION BY pickup_hour ORDER BY trips DESC, cell_y, cell_x))::INTEGER AS place,
       cell_y, cell_x, trips, trips / sum(trips) OVER (PARTITION BY pickup_hour) AS hour_share, revenue
FROM cells
QUALIFY place <= 10
"""

CELL_NET_FLOW = f"""
WITH ends AS (
    SELECT {sql.cell("pickup")}, hour(pickup_datetime)::INTEGER AS hour_of_day, -1 AS change
    FROM trips WHERE pickup_datetime IS NOT NULL AND {sql.PICKUP_IN_BOX}
    UNION ALL
    SELECT {sql.cell("dropoff")}, hour(dropoff_datetime)::INTEGER, 1
    FROM trips WHERE dropoff_datetime IS NOT NULL AND {sql.DROPOFF_IN_BOX}
)
SELECT cell_y, cell_x, hour_of_day, count(*) FILTER (change < 0) AS pickups,
       count(*) FILTER (change > 0) AS dropoffs, sum(change)::BIGINT AS net_inflow,
       (sum(sum(change)) OVER (PARTITION BY cell_y, cell_x ORDER BY hour_of_day))::BIGINT AS running_inflow
FROM ends
GROUP BY 1, 2, 3
"""

PEAK_CONCURRENT_TRIPS = f"""
WITH whole_seconds AS (
    SELECT date_trunc('second', pickup_datetime) AS pickup_datetime,
           date_trunc('second', dropoff_datetime) AS dropoff_datetime
    FROM trips
), touched AS (
    SELECT *, unnest(list_distinct([pickup_datetime::DATE, (dropoff_datetime - INTERVAL 1 SECOND)::DATE]))
                  AS service_day
    FROM whole_seconds WHERE {sql.DURATION_IS_VALID}
), spans AS (
    SELECT service_day, greatest(pickup_datetime, service_day::TIMESTAMP) AS starts,
           least(dropoff_datetime, (service_day + 1)::TIMESTAMP) AS stops
    FROM touched
), levels AS (
    SELECT service_day, moment, sum(change) OVER (PARTITION BY service_day ORDER BY moment) AS under_way, busy
    FROM (SELECT service_day, starts AS moment, 1 AS change, {sql.elapsed_seconds("starts", "stops")} AS busy FROM spans
          UNION ALL SELECT service_day, stops, -1, 0 FROM spans)
)
SELECT service_day, max(under_way)::BIGINT AS peak_trips,
       first(moment ORDER BY under_way DESC, moment) AS peak_at, sum(busy)::BIGINT AS busy_seconds
FROM levels
GROUP BY 1
"""

ROUTE_TRAVEL_TIMES = f"""
SELECT {sql.ROUTE}, count(*) AS trips, {sql.discrete_percentile(sql.TRIP_SECONDS, 1, 2)} AS median_seconds,
       {sql.discrete_percentile(sql.TRIP_SECONDS, 9, 10)} AS p90_seconds,
       avg(fare_amount) FILTER ({sql.in_amount_range("fare_amount")}) AS avg_fare
FROM trips
WHERE {sql.DURATION_IS_VALID} AND {sql.BOTH_IN_BOX}
GROUP BY 1, 2, 3, 4
"""

TRIPS_BY_ROUTE = f"SELECT {sql.ROUTE}, count(*) AS trips FROM trips WHERE {sql.BOTH_IN_BOX} GROUP BY ALL"

DENSE_CELLS = f"""
SELECT {sql.cell("pickup", per_degree=500)}, count(*) AS trips
FROM trips
WHERE {sql.PICKUP_IN_BOX}
GROUP BY 1, 2
QUALIFY count(*) * 20000 >= sum(count(*)) OVER ()
"""

EXACT_COLUMN_CARDINALITY = " UNION ALL ".join(
    f"""SELECT folder, '{name}' AS column_name, count({name}) AS filled_values,
               count(DISTINCT {name}) AS distinct_values
        FROM trips GROUP BY ROLLUP (folder)""" for name in sql.COLUMNS
)

SORTED_MONTHLY_VALUES = " UNION ALL ".join(
    f"""SELECT year(pickup_datetime) AS year, month(pickup_datetime) AS month, '{measure}' AS measure,
               list({value}::DOUBLE ORDER BY {value}) AS sorted_values
        FROM trips WHERE pickup_datetime IS NOT NULL AND {predicate} GROUP BY 1, 2"""
    for measure, value, predicate in [
        ("fare", "fare_amount", sql.in_amount_range("fare_amount")),
        ("distance", "trip_distance", "isfinite(trip_distance)"),
        ("duration", sql.TRIP_SECONDS, sql.DURATION_IS_VALID),
    ]
)

EXACT_DISTINCT_ROUTES = f"""
WITH driven AS (
    SELECT pickup_datetime::DATE AS driven_on, {sql.ROUTE}, count(*) AS trips
    FROM trips WHERE pickup_datetime IS NOT NULL AND {sql.BOTH_IN_BOX} GROUP BY ALL
)
SELECT pickup_day, (sum(trips) FILTER (driven_on = pickup_day))::BIGINT AS trips,
       count(*) FILTER (driven_on = pickup_day) AS routes,
       count(DISTINCT (from_y, from_x, to_y, to_x)) AS routes_28d
FROM (SELECT DISTINCT driven_on AS pickup_day FROM driven)
JOIN driven ON driven_on BETWEEN pickup_day - 27 AND pickup_day
GROUP BY 1
"""
