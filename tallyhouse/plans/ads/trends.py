"""Search trend cleaning, and reports computed from the raw trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from tallyhouse.functions.numbers import distinct_sketch
from tallyhouse.functions.times import week_start
from tallyhouse.operators.joins import join_on, get_distinct_keys, prefilter_by_keys
from tallyhouse.operators.ranking import top_k_per_group
from tallyhouse.operators.scaling import column_stats, impute_and_scale
from tallyhouse.plans.ads.performance import (
    ACTION_COUNTS,
    get_ads_for_countries,
    count_actions,
)
from tallyhouse.sources.files import materialize

TREND_COUNTRY = ["country_code", "country_name"]
COUNTRY_WEEK = ["country_name", "week_start"]
SAMPLE_FRACTION = 0.001


def count_trend_rows(
    trends: DataFrame, columns: Sequence[str] = ("score",)
) -> DataFrame:
    """Count rows as ``trend_rows``, grouped by country and the given columns."""
    return trends.groupBy(*TREND_COUNTRY, *columns).agg(count("*").alias("trend_rows"))


def clean_scores(trends: DataFrame, trend_counts: DataFrame | None = None) -> DataFrame:
    """Impute missing scores with the mean and min-max scale all scores to [0, 1].

    Most scores are missing, which may be informative, so ``score_null`` flags the imputed rows.
    Computing the statistics requires an extra scan of the trends unless the stored result of
    `count_trend_rows` is passed as ``trend_counts``.
    """
    stats = (
        None
        if trend_counts is None
        else column_stats(trend_counts, "score", "trend_rows")
    )
    return impute_and_scale(trends, "score", "score_null", stats)


def sample(
    trends: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = 0
) -> DataFrame:
    """Return a random sample of the cleaned trends, scaled using full-dataset statistics."""
    return clean_scores(trends).sample(fraction=fraction, seed=seed)


def score_stats(trends: DataFrame) -> DataFrame:
    """Return one row with the raw score null count and the statistics used by `clean_scores`."""
    renames = {statistic: f"{statistic}_score" for statistic in ("min", "max", "mean")}
    return column_stats(trends, "score").withColumnsRenamed(renames)


def get_distinct_country_terms(trends: DataFrame) -> DataFrame:
    """Return the distinct terms per country."""
    return trends.select("country_code", "country_name", "term").distinct()


def get_weekly_top_terms(trends: DataFrame, k: int = 5) -> DataFrame:
    """Return the top k terms by maximum raw score per country and week, including ties."""
    max_scores = (
        trends.filter(col("score").isNotNull())
        .dropna(subset=[*COUNTRY_WEEK, "term"])
        .groupBy(*COUNTRY_WEEK, "term")
        .agg(F.max("score").alias("best_score"))
    )
    return top_k_per_group(max_scores, COUNTRY_WEEK, "best_score", k, "term_rank")


def estimate_term_counts(trends: DataFrame) -> DataFrame:
    """Estimate distinct term counts per country and week, per country, and overall.

    HLL sketches are built once per country and week, then merged for the coarser grains.
    """
    weekly_sketches = (
        trends.dropna(subset=[*COUNTRY_WEEK, "term"])
        .groupBy(*COUNTRY_WEEK)
        .agg(distinct_sketch(col("term")).alias("sketch"))
    )

    def estimate_at_grain(grain: str, *keys: str) -> DataFrame:
        estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("term_num")
        return (
            weekly_sketches.groupBy(*keys)
            .agg(estimate)
            .select(lit(grain).alias("grain"), "*")
        )

    return (
        estimate_at_grain("week", *COUNTRY_WEEK)
        .unionByName(
            estimate_at_grain("country", "country_name"), allowMissingColumns=True
        )
        .unionByName(estimate_at_grain("all"), allowMissingColumns=True)
    )


def join_ad_presence(
    trends: DataFrame, totals: DataFrame, logs: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Return each country's search interest, web traffic, and whether it has any ad with logs."""
    search_interest = materialize(
        trends.filter(col("country_name").isNotNull())
        .groupBy("country_name")
        .agg(
            count("*").alias("trend_rows"), count_distinct("term").alias("term_count")
        ),
        "interest",
    )
    country = col("country").alias("country_name")
    ads = get_ads_for_countries(totals, logs, search_interest)
    ad_counts = ads.groupBy(country).agg(count_distinct("ad_id").alias("ad_count"))
    return (
        search_interest.join(ad_counts, "country_name", "left")
        .join(
            traffic.select(country, "pageviews", "transactions"), "country_name", "left"
        )
        .fillna(0, ["ad_count"])
        .withColumn("reached", col("ad_count") > 0)
    )


def join_weekly_ad_actions(trends: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the mean raw score and ad action counts per country and week."""
    search_interest = materialize(
        trends.dropna(subset=COUNTRY_WEEK)
        .groupBy(*COUNTRY_WEEK)
        .agg(avg("score").alias("mean_score")),
        "interest",
    )
    group_keys = [
        col("country").alias("country_name"),
        week_start(col("log_time")).alias("week_start"),
    ]
    countries = get_distinct_keys(search_interest, "country_name")
    action_counts = count_actions(
        prefilter_by_keys(logs, "country", countries), group_keys
    )
    # The left join keys are never null, so a null-safe join is equivalent. A plain join would add
    # a null check that parses each timestamp again.
    joined = join_on(
        search_interest, action_counts, COUNTRY_WEEK, "left", null_safe=True
    )
    return joined.fillna(0, list(ACTION_COUNTS))
