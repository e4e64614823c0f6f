"""Aggregate logged ad actions and join them to ad performance totals."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from tallyhouse.functions.numbers import safe_divide
from tallyhouse.operators.counting import pivot_counts
from tallyhouse.operators.joins import get_distinct_keys, prefilter_by_keys, skew_join
from tallyhouse.plans.ads.ingest import COUNT_FIELDS, TOTALS_STRUCT_COLUMN

AD_KEY = ("ad_id", "country")
ACTIONS = ("click", "view", "purchase")
ACTION_COUNTS = tuple(f"{action}_num" for action in ACTIONS)
# `count_actions` or `count_each_action`.
ActionCounter = Callable[[DataFrame], DataFrame]


def count_actions(
    logs: DataFrame, keys: Sequence[str | Column] = AD_KEY, weight: str | None = None
) -> DataFrame:
    """Count clicks, views and purchases per group in a batch or stream of parsed logs."""
    return pivot_counts(logs, keys, "user_action", ACTIONS, weight)


def count_daily_actions(logs: DataFrame) -> DataFrame:
    """Count clicks, views and purchases per ad and UTC day."""
    return count_actions(
        logs, ["ad_id", col("log_time").cast("date").alias("log_date")]
    )


def count_each_action(logs: DataFrame) -> DataFrame:
    """Count all action types in long format, with one row per ad, country and action."""
    return logs.groupBy(*AD_KEY, "user_action").agg(count("*").alias("action_num"))


def add_ctr(totals: DataFrame) -> DataFrame:
    """Return each ad with its country, totals struct and click-through rate."""
    totals_struct = col(TOTALS_STRUCT_COLUMN)
    ctr = safe_divide(totals_struct["clicks"], totals_struct["impressions"]).alias(
        "ctr"
    )
    return totals.select(
        "ad_id", totals_struct["country"].alias("country"), totals_struct, ctr
    )


def join_action_counts(totals: DataFrame, action_counts: DataFrame) -> DataFrame:
    """Return the ads that have logged actions, with their click-through rate and action counts.

    Logs are aggregated before the join, so high-traffic ads cost no more to join than others.
    """
    return skew_join(add_ctr(totals), action_counts, AD_KEY, unique_other=True)


def get_ads_for_countries(
    totals: DataFrame,
    logs: DataFrame,
    countries: DataFrame,
    count_fn: ActionCounter = count_actions,
) -> DataFrame:
    """Apply `join_action_counts` for the ``country_name`` values in ``countries``.

    Both inputs are prefiltered to avoid shuffling rows from other countries.
    """
    country_keys = get_distinct_keys(countries, "country_name")
    action_counts = count_fn(prefilter_by_keys(logs, "country", country_keys))
    return join_action_counts(
        prefilter_by_keys(totals, f"{TOTALS_STRUCT_COLUMN}.country", country_keys),
        action_counts,
    )


def unnest_totals(df: DataFrame) -> DataFrame:
    """Replace the totals struct with its region and three count fields, preserving column order."""
    position = df.columns.index(TOTALS_STRUCT_COLUMN)
    fields = (f"{TOTALS_STRUCT_COLUMN}.{name}" for name in ("region_id", *COUNT_FIELDS))
    return df.select(*df.columns[:position], *fields, *df.columns[position + 1 :])


def audit_join(totals: DataFrame, logs: DataFrame) -> DataFrame:
    """Report each side's row count and the `join_action_counts` match status per ad and country."""
    join_keys = totals.select(
        "ad_id", f"{TOTALS_STRUCT_COLUMN}.country", lit(True).alias("is_ad")
    ).unionByName(logs.select(*AD_KEY, lit(False).alias("is_ad")))
    status = (
        when(col("ad_id").isNull() | col("country").isNull(), "no_key")
        .when(col("log_rows") == 0, "no_logs")
        .when(col("ad_rows") == 0, "no_ad")
        .otherwise("matched")
    )
    return (
        join_keys.groupBy(*AD_KEY)
        .agg(
            count_if("is_ad").alias("ad_rows"),
            count_if(~col("is_ad")).alias("log_rows"),
        )
        .withColumn("status", status)
    )
