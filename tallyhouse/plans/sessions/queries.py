"""Standalone session queries over a data directory. Output tables go to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.sessions import job, transforms
from tallyhouse.plans.sessions.transforms import PROTECTED_COUNTRY, SESSION_THRESHOLD
from tallyhouse.sources.datasets import dataset_path, load
from tallyhouse.sources.warehouse import ScratchWarehouse


def _load_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return transforms.flatten_sessions(load(spark, data_dir, "web_sessions"))


def session_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the snapshot, with one flattened row per session."""
    sessions = load(spark, data_dir, "web_sessions")
    return job.write_snapshot(ScratchWarehouse(spark, "sessions"), sessions)


def country_sessions(
    spark: SparkSession, data_dir: str, threshold: int = SESSION_THRESHOLD
) -> DataFrame:
    """Write session counts per country and return those above the threshold."""
    warehouse = ScratchWarehouse(spark, "sessions")
    counts = job.refresh_country_counts(warehouse, _load_snapshot(spark, data_dir))
    return transforms.filter_countries_above_threshold(counts, threshold)


def redacted_sessions(
    spark: SparkSession, data_dir: str, country: str = PROTECTED_COUNTRY
) -> DataFrame:
    """Return a protected country's sessions with page views and hits redacted."""
    return transforms.redact_country(_load_snapshot(spark, data_dir), country)


def masked_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and masked visitor ID of each session."""
    return transforms.mask_visitor_ids(_load_snapshot(spark, data_dir))


def shareable_sessions(
    spark: SparkSession, data_dir: str, country: str = PROTECTED_COUNTRY
) -> DataFrame:
    """Write and return all sessions with visitor IDs masked and one country's metrics redacted."""
    shareable = transforms.mask_and_redact_sessions(
        _load_snapshot(spark, data_dir), country
    )
    return ScratchWarehouse(spark, "sessions").replace("shareable_sessions", shareable)


def approx_visitors_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact session count and approximate distinct visitor count per country."""
    return transforms.visitors_by_country(_load_snapshot(spark, data_dir))


def country_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return total page views and transactions per country."""
    traffic = transforms.traffic_by_country(load(spark, data_dir, "web_sessions"))
    return ScratchWarehouse(spark, "sessions").replace("country_traffic", traffic)


def session_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the session job and return the row counts of its four outputs."""
    warehouse = ScratchWarehouse(spark, "sessions")
    return job.run_session_job(warehouse, dataset_path(data_dir, "web_sessions"))
