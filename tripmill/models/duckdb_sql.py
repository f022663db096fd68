"""DuckDB SQL for the monthly tariff regression, the only model with an exact expected result."""

from tripmill.functions import duckdb_sql as sql

# Regress fare and duration on miles, then regress the fare residuals on the duration residuals.
MONTHLY_TARIFFS = f"""
WITH metered AS (
    SELECT year(pickup_datetime)::INTEGER AS year, month(pickup_datetime)::INTEGER AS month,
           fare_amount AS fare, trip_distance AS miles, {sql.TRIP_SECONDS} / 60 AS duration
    FROM trips
    WHERE fare_amount > 0 AND fare_amount <= 1000 AND trip_distance > 0 AND trip_distance <= 100
      AND isfinite(fare_amount + trip_distance) AND {sql.TRIP_SECONDS} BETWEEN 6 AND 10800
), on_miles AS (
    SELECT year, month,
           covar_pop(fare, miles) / nullif(var_pop(miles), 0) AS fare_slope,
           covar_pop(duration, miles) / nullif(var_pop(miles), 0) AS duration_slope
    FROM metered GROUP BY 1, 2
), prices AS (
    SELECT year, month,
           CASE WHEN var_pop(duration - duration_slope * miles) > 1e-12 * var_pop(duration)
                THEN regr_slope(fare - fare_slope * miles, duration - duration_slope * miles) END AS per_minute,
           fare_slope - per_minute * duration_slope AS per_mile
    FROM metered JOIN on_miles USING (year, month)
    GROUP BY year, month, fare_slope, duration_slope
)
SELECT year, month, count(*) AS trips, avg(fare - per_mile * miles - per_minute * duration) AS base_fare,
       per_mile, per_minute, stddev_pop(fare - per_mile * miles - per_minute * duration) AS rmse
FROM metered JOIN prices USING (year, month)
GROUP BY year, month, per_mile, per_minute
HAVING count(*) >= 30
"""
