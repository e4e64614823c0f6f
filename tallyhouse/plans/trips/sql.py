"""DuckDB SQL over the raw table for the taxi trip queries that do not require a model."""

INCOMPLETE_TRIPS_SQL = """
SELECT *, concat_ws(',',
    CASE WHEN trip_distance IS NULL THEN 'trip_distance' END,
    CASE WHEN pickup_datetime IS NULL THEN 'pickup_datetime' END,
    CASE WHEN dropoff_datetime IS NULL THEN 'dropoff_datetime' END,
    CASE WHEN passenger_count IS NULL THEN 'passenger_count' END,
    CASE WHEN tolls_amount IS NULL THEN 'tolls_amount' END,
    CASE WHEN fare_amount IS NULL THEN 'fare_amount' END
) AS missing_columns
FROM taxi_trips
WHERE missing_columns <> ''
"""

TRIP_NULL_AUDIT_SQL = f"SELECT count(*) AS any_na FROM ({INCOMPLETE_TRIPS_SQL})"

NUMBERED_TRIPS_SQL = """
SELECT *, CASE WHEN row_num % 10 < 8 THEN 'train' ELSE 'test' END AS split
FROM (
    SELECT *,
           row_number() OVER (
               ORDER BY pickup_datetime NULLS FIRST, dropoff_datetime NULLS FIRST,
                        fare_amount NULLS FIRST, tolls_amount NULLS FIRST,
                        trip_distance NULLS FIRST, passenger_count NULLS FIRST
           ) AS row_num,
           tolls_amount + fare_amount AS total_fare,
           date_sub('minute', pickup_datetime, dropoff_datetime) AS trip_duration,
           hour(pickup_datetime) AS pickup_hour,
           dayofweek(pickup_datetime) + 1 AS pickup_day_of_week
    FROM taxi_trips
)
"""

TRIP_SPLIT_SQL = f"""
SELECT row_num, total_fare, trip_duration, pickup_hour, pickup_day_of_week, split
FROM ({NUMBERED_TRIPS_SQL})
"""

TRIP_FEATURES_SQL = f"SELECT * EXCLUDE (split) FROM ({TRIP_SPLIT_SQL})"
