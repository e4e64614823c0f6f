"""The session job: writes the snapshot, country counts and three reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.quality import row_counts
from tallyhouse.plans.sessions import transforms
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.warehouse import Warehouse


def write_snapshot(warehouse: Warehouse, sessions: DataFrame) -> DataFrame:
    """Overwrite ``session_snapshot`` with the flattened sessions."""
    return warehouse.replace("session_snapshot", transforms.flatten_sessions(sessions))


def refresh_country_counts(warehouse: Warehouse, snapshot: DataFrame) -> DataFrame:
    """Rebuild ``country_session_counts`` so threshold queries need not scan the snapshot."""
    return warehouse.replace(
        "country_session_counts", transforms.count_by_country(snapshot)
    )


def run_session_job(
    warehouse: Warehouse,
    sessions_path: str,
    threshold: int = transforms.SESSION_THRESHOLD,
    protected_country: str = transforms.PROTECTED_COUNTRY,
) -> DataFrame:
    """Write the snapshot and reports from a Parquet source, and return their row counts.

    Every table is rebuilt from its upstream table, so an interrupted job can safely be rerun.
    """
    sessions = read_dataset(warehouse.spark, sessions_path, "web_sessions")
    snapshot = write_snapshot(warehouse, sessions)
    counts = refresh_country_counts(warehouse, snapshot)
    reports = warehouse.replace_all(
        {
            "country_sessions": transforms.filter_countries_above_threshold(
                counts, threshold
            ),
            "redacted_sessions": transforms.redact_country(snapshot, protected_country),
            "masked_sessions": transforms.mask_visitor_ids(snapshot),
        }
    )
    return row_counts({"session_snapshot": snapshot, **reports})
