"""Standalone activity queries over a data directory. Tables are written to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import cells as wide
from tallyhouse.plans.activity import accounts, reports
from tallyhouse.plans.activity.log import parse_log
from tallyhouse.sources.datasets import SCHEMAS, dataset_path, load
from tallyhouse.sources.warehouse import ScratchWarehouse


def _load_accounts_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return latest_user_activity(spark, data_dir), parse_log(
        load(spark, data_dir, "activity_log")
    )


def load_user_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user records into a new cell table, with one cell per field and version."""
    records = load(spark, data_dir, "user_records")
    return accounts.upsert_records(ScratchWarehouse(spark, "activity"), records)


def upsert_user_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the user records into the existing cells and return the merged table."""
    records = load(spark, data_dir, "user_records")
    cells = load(spark, data_dir, "activity_cells")
    return accounts.upsert_records(ScratchWarehouse(spark, "activity"), records, cells)


def latest_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's current user name, activity type and activity time."""
    return accounts.get_current_activity(load(spark, data_dir, "activity_cells"))


def nested_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's full history as one nested row, using a view over the cell files."""
    warehouse = ScratchWarehouse(spark, "activity")
    path = dataset_path(data_dir, "activity_cells")
    warehouse.register("activity_cells", SCHEMAS["activity_cells"], path=path)
    return accounts.create_nested_view(warehouse, "activity_cells")


def paged_nested_cells(
    spark: SparkSession, data_dir: str, versions: int = accounts.PAGE_VERSIONS
) -> DataFrame:
    """Write and return each account's full history in pages of up to ``versions`` versions per cell."""
    cells = load(spark, data_dir, "activity_cells")
    return accounts.write_paged_cells(
        ScratchWarehouse(spark, "activity"), cells, versions
    )


def recent_nested_cells(
    spark: SparkSession, data_dir: str, versions: int = 3
) -> DataFrame:
    """Return nested rows with only the latest versions of each cell, to keep row sizes small."""
    recent_cells = wide.get_latest_versions(
        load(spark, data_dir, "activity_cells"), versions
    )
    return wide.nest_cells(recent_cells, accounts.FAMILIES)


def cell_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the schemaless cell table and their version counts."""
    return wide.profile_columns(load(spark, data_dir, "activity_cells"))


def cells_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each account by column position and flag whether the expected columns were found."""
    return accounts.read_by_position(load(spark, data_dir, "activity_cells"))


def login_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logins from the log, newest first, joined to each user's current activity."""
    return reports.sort_by_login_time_desc(
        reports.join_logins(*_load_accounts_and_log(spark, data_dir))
    )


def merged_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated events from both sources, with a presence flag for each source."""
    return reports.merge_events(*_load_accounts_and_log(spark, data_dir))


def login_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by distinct login count."""
    return reports.rank_users(
        reports.count_distinct_logins(*_load_accounts_and_log(spark, data_dir))
    )


def login_leaders(
    spark: SparkSession, data_dir: str, n: int = reports.TOP_USER_COUNT
) -> DataFrame:
    """Return the top n users by distinct login count."""
    return reports.get_top_users(
        reports.count_distinct_logins(*_load_accounts_and_log(spark, data_dir)), n
    )
