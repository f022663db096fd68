"""DuckDB SQL equivalents of the batch jobs' results."""

from tripmill.operators.duckdb_sql import ENRICHED_TRIPS, MART_VALUES, STAGED_TRIPS

REVENUE_MART = (
    f"SELECT {MART_VALUES} FROM ({STAGED_TRIPS}) GROUP BY 1 ORDER BY 1 NULLS LAST"
)

PARTITION_SUMMARY = f"""
SELECT year, month, date, count(*) AS trips, count(DISTINCT trip_id) AS distinct_trip_ids,
       count(*) FILTER (is_valid_coordinates AND is_valid_fare) AS valid_trips,
       min(pickup_time_utc) AS first_pickup, max(pickup_time_utc) AS last_pickup
FROM ({ENRICHED_TRIPS})
GROUP BY ALL
"""

LAYER_ROW_COUNTS = f"""
WITH staged AS (SELECT count(*), count(pickup_datetime) FROM ({STAGED_TRIPS}))
SELECT 'raw_trips' AS relation, count(*) AS trips, count(nullif(pickup_datetime, '')) AS with_pickup
FROM trip_texts
UNION ALL SELECT 'staged_trips', * FROM staged
UNION ALL SELECT 'daily_revenue', * FROM staged
UNION ALL SELECT 'processed', count(*), count(pickup_datetime) FROM trips
"""
