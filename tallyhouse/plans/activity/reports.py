"""Reports over both activity sources: the current account rows and the parsed log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    desc_nulls_last,
    lit,
)

from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ranking import rank_by_count, sort_with_salted_ties, top_n

EVENT_KEY = ("user_name", "activity_type", "activity_time")
TOP_USER_COUNT = 2


def filter_logins(events: DataFrame) -> DataFrame:
    """Return the login events from either source."""
    return events.filter(col("activity_type") == "login").select(*EVENT_KEY)


def join_logins(accounts: DataFrame, log_events: DataFrame) -> DataFrame:
    """Join each login in the log to the current activity of every account with that user name."""
    logins = filter_logins(log_events).select(
        "user_name", *(col(name).alias(f"csv_{name}") for name in EVENT_KEY)
    )
    joined_df = skew_join(logins, accounts.select(*EVENT_KEY), ["user_name"])
    return joined_df.select(*EVENT_KEY, *(f"csv_{name}" for name in EVENT_KEY))


def sort_by_login_time_desc(joined_df: DataFrame) -> DataFrame:
    """Sort the output of `join_logins` by descending login time, with nulls last."""
    return sort_with_salted_ties(joined_df, desc_nulls_last("csv_activity_time"))


def merge_events(accounts: DataFrame, log_events: DataFrame) -> DataFrame:
    """Deduplicate events across both sources and flag which sources contain each event."""
    events = accounts.select(*EVENT_KEY, lit(True).alias("from_cells")).unionByName(
        log_events.select(*EVENT_KEY, lit(False).alias("from_cells"))
    )
    return events.groupBy(*EVENT_KEY).agg(
        bool_or("from_cells").alias("in_cells"),
        bool_or(~col("from_cells")).alias("in_csv"),
    )


def union_logins(accounts: DataFrame, log_events: DataFrame) -> DataFrame:
    """Return the user and time of every login in both sources. Supports batch and streaming."""
    return (
        filter_logins(accounts)
        .unionByName(filter_logins(log_events))
        .drop("activity_type")
    )


def count_per_user(logins: DataFrame) -> DataFrame:
    """Count logins per user."""
    return logins.groupBy("user_name").agg(count("*").alias("login_count"))


def count_distinct_logins(accounts: DataFrame, log_events: DataFrame) -> DataFrame:
    """Count distinct logins per user across both sources.

    Deduplicating on user and time first avoids skew by spreading a high-volume user across tasks.
    """
    return count_per_user(union_logins(accounts, log_events).distinct())


def rank_users(login_counts: DataFrame) -> DataFrame:
    """Rank all users by descending login count."""
    return rank_by_count(login_counts, "login_count", "login_rank")


def get_top_users(login_counts: DataFrame, n: int = TOP_USER_COUNT) -> DataFrame:
    """Return the top n users by login count, breaking ties at the cutoff by ascending user name."""
    return top_n(
        login_counts, "login_count", asc_nulls_last("user_name"), n, "login_rank"
    )
