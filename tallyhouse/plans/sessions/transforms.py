"""Transforms that flatten nested web sessions into a snapshot and build reports from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, zeroifnull

from tallyhouse.functions.numbers import approx_distinct
from tallyhouse.functions.text import mask_ends
from tallyhouse.operators.privacy import redact_where

PROTECTED_COUNTRY = "United States"
SESSION_THRESHOLD = 10
REDACTED_METRICS = ("pageviews", "hits")


def flatten_sessions(sessions: DataFrame) -> DataFrame:
    """Build the snapshot by flattening the nested fields that reports need."""
    return sessions.select(
        "full_visitor_id",
        "visit_id",
        "visit_number",
        "visit_start_time",
        "visit_date",
        "totals.visits",
        "totals.hits",
        "totals.pageviews",
        "traffic_source.medium",
        "device.device_category",
        "geo_network.country",
    )


def count_by_country(snapshot: DataFrame) -> DataFrame:
    """Count sessions per country, including those with a null country."""
    return snapshot.groupBy("country").agg(count("*").alias("session_count"))


def filter_countries_above_threshold(
    counts: DataFrame, threshold: int = SESSION_THRESHOLD
) -> DataFrame:
    """Return countries with more sessions than the threshold, by descending session count."""
    return counts.filter(col("session_count") > threshold).orderBy(
        desc("session_count")
    )


def visitors_by_country(snapshot: DataFrame) -> DataFrame:
    """Return the session count and approximate distinct visitor count per country."""
    return snapshot.groupBy("country").agg(
        count("*").alias("session_count"),
        approx_distinct(col("full_visitor_id")).alias("visitor_num"),
    )


def redact_country(snapshot: DataFrame, country: str = PROTECTED_COUNTRY) -> DataFrame:
    """Return one country's sessions with null traffic metrics, without reading those columns."""
    null_metrics = (
        lit(None).cast("bigint").alias(metric) for metric in REDACTED_METRICS
    )
    protected_sessions = snapshot.filter(col("country") == country)
    return protected_sessions.select("full_visitor_id", "country", *null_metrics)


def mask_visitor_ids(snapshot: DataFrame) -> DataFrame:
    """Return raw and masked visitor IDs to verify the masking. The output is not safe to share."""
    masked_id = mask_ends(col("full_visitor_id")).alias("masked_visitor_id")
    return snapshot.select("full_visitor_id", masked_id, "visit_id", "visit_date")


def mask_and_redact_sessions(
    snapshot: DataFrame, country: str = PROTECTED_COUNTRY
) -> DataFrame:
    """Return all sessions with visitor IDs masked and one country's metrics redacted."""
    redacted = redact_where(snapshot, col("country") == country, REDACTED_METRICS)
    masked_id = mask_ends(col("full_visitor_id")).alias("masked_visitor_id")
    return redacted.select(
        masked_id, "visit_id", "visit_date", "country", *REDACTED_METRICS
    )


def traffic_by_country(sessions: DataFrame) -> DataFrame:
    """Sum page views and transactions per country from nested sessions; see `sum_traffic`."""
    traffic = sessions.select(
        "geo_network.country", "totals.pageviews", "totals.transactions"
    )
    return sum_traffic(traffic)


def sum_traffic(traffic: DataFrame) -> DataFrame:
    """Sum traffic metrics per country from session rows or partial aggregates.

    Sessions without a purchase have null transactions, so an all-null group sums to 0. Null page
    views mean the value was not recorded, so an all-null group stays null.
    """
    return traffic.groupBy("country").agg(
        F.sum("pageviews").alias("pageviews"),
        zeroifnull(F.sum("transactions")).alias("transactions"),
    )
