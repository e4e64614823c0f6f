"""Geographic targeting coverage for ads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from tallyhouse.functions.numbers import parse_integer


def count_targets(targets: DataFrame, mapping: DataFrame) -> DataFrame:
    """Count distinct cities and regions per country code and name.

    IDs are joined as integers, so padding is ignored. Locations with no matching target get a null
    country code. Both sides are deduplicated before the join so duplicates cannot cause fan-out.
    """
    country_codes = targets.select(
        parse_integer(col("criteria_id")).alias("place"), "country_code"
    )
    locations = mapping.select(
        parse_integer(col("ads_criteria_id")).alias("place"),
        col("target_country_region").alias("country_name"),
        "target_city",
        "target_region",
    )
    return (
        locations.distinct()
        .join(country_codes.distinct(), "place", "left")
        .groupBy("country_code", "country_name")
        .agg(
            count_distinct("target_city").alias("target_city_num"),
            count_distinct("target_region").alias("target_region_num"),
        )
    )
