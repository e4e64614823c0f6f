"""The raw input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.text import quote_name
from tallyhouse.sources import files

ACTIVITY_LOG_FIELDS = (
    "user_name",
    "activity_type",
    "activity_time",
    "user_location",
    "device_type",
)
AD_PERFORMANCE_FIELDS = (
    "ad_id",
    "region_id",
    "impressions",
    "clicks",
    "conversions",
    "country",
)
CUSTOMER_LOG_FIELDS = ("log_id", "log_time", "ad_id", "user_action", "country")

# Maps each flight delay cause to the field that holds its delay in minutes.
DELAY_CAUSE_FIELDS = {
    "carrier": "delay_carrier_mins",
    "weather": "delay_weather_mins",
    "national_aviation": "delay_national_aviation_mins",
    "security": "delay_security_mins",
    "late_aircraft": "delay_late_aircraft_mins",
}
ARRIVAL_FIELDS = (
    "carrier_code",
    "flight_date",
    "flight_no",
    "tail_no",
    "origin",
    "scheduled_arrival",
    "actual_arrival",
    "scheduled_elapsed",
    "actual_elapsed",
    "delay_mins",
    "wheels_on_time",
    "taxi_in_mins",
    *DELAY_CAUSE_FIELDS.values(),
)
DEPARTURE_FIELDS = (
    "carrier_code",
    "flight_date",
    "flight_no",
    "tail_no",
    "destination",
    "scheduled_departure",
    "actual_departure",
    "scheduled_elapsed",
    "actual_elapsed",
    "delay_mins",
    "wheels_off_time",
    "taxi_out_mins",
    *DELAY_CAUSE_FIELDS.values(),
)


def string_schema(fields: Iterable[str]) -> str:
    """Build an all-STRING DDL schema, so that invalid values can be reported verbatim."""
    return ", ".join(f"{quote_name(field)} STRING" for field in fields)


SCHEMAS = {
    "web_sessions": """
        full_visitor_id STRING, visit_id BIGINT, visit_number BIGINT, visit_start_time BIGINT,
        visit_date STRING,
        totals STRUCT<visits: BIGINT, hits: BIGINT, pageviews: BIGINT, transactions: BIGINT>,
        traffic_source STRUCT<medium: STRING>, device STRUCT<device_category: STRING>,
        geo_network STRUCT<country: STRING>""",
    "activity_cells": """
        row_key STRING, col_family STRING, col_name STRING, cell_time TIMESTAMP_NTZ,
        cell_value BINARY""",
    "user_records": """
        row_key STRING, user_name STRING, activity_type STRING, activity_time STRING,
        written_at TIMESTAMP_NTZ""",
    "activity_log": string_schema(ACTIVITY_LOG_FIELDS),
    "taxi_trips": """
        trip_distance DOUBLE, pickup_datetime TIMESTAMP_NTZ, dropoff_datetime TIMESTAMP_NTZ,
        passenger_count BIGINT, tolls_amount DOUBLE, fare_amount DOUBLE""",
    "search_trends": """
        country_code STRING, country_name STRING, term STRING, week_start DATE, score BIGINT""",
    "geo_targets": "criteria_id STRING, country_code STRING",
    "geo_mapping": """
        ads_criteria_id STRING, target_country_region STRING, target_city STRING,
        target_region STRING""",
    "ad_performance": string_schema(AD_PERFORMANCE_FIELDS),
    "customer_logs": string_schema(CUSTOMER_LOG_FIELDS),
    "flight_arrivals": string_schema(("airport", "file_name", *ARRIVAL_FIELDS)),
    "flight_departures": string_schema(("airport", "file_name", *DEPARTURE_FIELDS)),
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table, which is a Parquet file or a directory of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files using the declared schema of a raw table."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a raw table from a data directory."""
    return read_dataset(spark, dataset_path(data_dir, name), name)


def register_raw_views(spark: SparkSession, data_dir: str) -> None:
    """Register each raw table found in a data directory as a temporary view of the same name."""
    for name in SCHEMAS:
        if files.exists(spark, dataset_path(data_dir, name)):
            load(spark, data_dir, name).createOrReplaceTempView(name)
