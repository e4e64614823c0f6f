"""Reports on the analysis table, computed from its inputs without materializing the full join."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    rint,
    zeroifnull,
)

from tallyhouse.functions.numbers import approx_distinct, safe_divide, round_half_away
from tallyhouse.operators.correlation import weighted_pairwise_corr
from tallyhouse.operators.counting import repeat_rows, aggregate_shares
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import top_k_per_group, top_scores
from tallyhouse.plans.ads.mart import TRAFFIC_TOTALS, AdMart
from tallyhouse.plans.ads.performance import unnest_totals
from tallyhouse.plans.ads.trends import TREND_COUNTRY

REPORT_WEEK = date(2024, 12, 1)


def _score_in_thousandths() -> Column:
    """Convert the cleaned score to integer thousandths so that sums and ties are exact."""
    return rint(col("score") * 1000).cast("bigint")


def _get_trends_with_ads(mart: AdMart) -> DataFrame:
    """Return trends for countries with ads; ``copies`` is their fan-out in the analysis table."""
    fanout = (
        mart.with_fanout(mart.countries())
        .filter(col("ad_copies").isNotNull())
        .select(*TREND_COUNTRY, (col("geo_copies") * col("ad_copies")).alias("copies"))
    )
    trends = lookup_join(mart.trends, fanout, TREND_COUNTRY, null_safe=True)
    return trends.withColumnRenamed("country_name", "country")


def get_top_rows_for_week(
    mart: AdMart, week: date = REPORT_WEEK, k: int = 5
) -> DataFrame:
    """Return the week's top k analysis rows by score per country with ads, including ties."""
    week_trends = _get_trends_with_ads(mart).filter(col("week_start") == week)
    df = week_trends.select("term", "country", "score", "copies")
    scores = top_scores(df, ["country"], "score", k, weight="copies").drop("rank")
    return repeat_rows(
        lookup_join(df, scores, ["country", "score"], null_safe=True), "copies"
    )


def get_top_terms(mart: AdMart, k: int = 10) -> DataFrame:
    """Return the top k terms by total score per country with ads, including ties.

    To rank within one ad, term or country, pass the result of `AdMart.filtered`.
    """
    score_sums = (
        _get_trends_with_ads(mart)
        .filter(col("term").isNotNull())
        .groupBy("country", "term")
        .agg(F.sum(_score_in_thousandths() * col("copies")).alias("score_sum"))
        .filter(col("score_sum").isNotNull())
    )
    top_terms = top_k_per_group(score_sums, ["country"], "score_sum", k, "term_rank")
    return top_terms.withColumn("score_sum", col("score_sum") / 1000)


def drill_down_top_terms(mart: AdMart, top_terms: DataFrame) -> DataFrame:
    """Break down the stored result of `get_top_terms` by ad and week."""
    ranks = top_terms.select(col("country").alias("country_name"), "term", "term_rank")
    top_terms_mart = mart.with_trends(
        lookup_join(mart.trends, ranks, ["country_name", "term"])
    )
    weekly_totals = (
        top_terms_mart.trend_weights(["term", "term_rank", "week_start", "score"])
        .groupBy("country", "term", "term_rank", "week_start")
        .agg(
            F.sum(_score_in_thousandths() * col("weight")).alias("total"),
            F.sum("weight").alias("rows"),
        )
    )
    ad_counts = mart.ads.groupBy("country", "ad_id").agg(count("*").alias("copies"))
    return lookup_join(ad_counts, weekly_totals, ["country"]).select(
        "country",
        "term",
        "ad_id",
        "week_start",
        "term_rank",
        (col("total") * col("copies") / 1000).alias("score_sum"),
        (col("rows") * col("copies")).alias("row_count"),
    )


def mean_ctr(
    mart: AdMart, ad_keys: Sequence[str] = (), trend_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean click-through rate (CTR) and ``row_count``, grouped by ad and trend keys.

    This averages the CTR of the analysis rows rather than dividing total clicks by total
    impressions, so each ad is weighted by its country's trend row count.
    """
    ctr_sums = (
        unnest_totals(mart.ads)
        .filter(col("ctr").isNotNull())
        .groupBy(*dict.fromkeys(["country", *ad_keys]))
        .agg(F.sum("ctr").alias("ctr_sum"), count("*").alias("ad_rows"))
    )
    weight = col("weight")
    row_count = zeroifnull(F.sum(weight * col("ad_rows")))
    ctr = safe_divide(F.sum(weight * col("ctr_sum")), row_count)
    return (
        ctr_sums.join(mart.trend_weights(trend_keys), "country")
        .groupBy(*ad_keys, *trend_keys)
        .agg(row_count.alias("row_count"), ctr.alias("ctr"))
    )


def build_ctr_cube(mart: AdMart) -> DataFrame:
    """Compute `mean_ctr` per region for every combination of ad, term and country filters.

    A null ``ad_id``, ``term`` or ``country`` means that the filter is unset. Each side is
    pre-aggregated with and without its filter column, so the sides are joined only once and the
    analysis table is never built.
    """
    ctr_sums = (
        unnest_totals(mart.ads)
        .filter(col("ctr").isNotNull())
        .withColumn("ad_id", _explode_filter_values("ad_id"))
        .groupBy("country", "region_id", "ad_id")
        .agg(F.sum("ctr").alias("ctr_sum"), count("*").alias("ad_rows"))
    )
    terms = mart.trend_weights(["term"]).withColumn(
        "term", _explode_filter_values("term")
    )
    weights = terms.groupBy("country", "term").agg(F.sum("weight").alias("weight"))
    row_count = F.sum(col("weight") * col("ad_rows"))
    ctr = F.sum(col("weight") * col("ctr_sum")) / row_count
    return (
        lookup_join(weights, ctr_sums, ["country"])
        .withColumn("country", _explode_filter_values("country"))
        .groupBy("ad_id", "term", "country", "region_id")
        .agg(row_count.alias("row_count"), ctr.alias("ctr"))
    )


def _explode_filter_values(column: str) -> Column:
    """Explode a column into its matching filter values: its own value, if any, and null (unset)."""
    return explode(array_distinct(array(column, lit(None))))


def rank_countries_by_ctr(mart: AdMart) -> DataFrame:
    """Rank countries by descending mean CTR, then round the CTR to two decimals."""
    ranked = mean_ctr(mart, ["country"]).orderBy(desc("ctr"), "country")
    return ranked.select("country", round_half_away(col("ctr"), 2).alias("ctr"))


def rank_ads_by_ctr(mart: AdMart) -> DataFrame:
    """Rank ads by descending mean CTR across all their countries."""
    return mean_ctr(mart, ["ad_id"]).drop("row_count").orderBy(desc("ctr"), "ad_id")


def compute_correlations(mart: AdMart) -> DataFrame:
    """Compute pairwise correlations of score, conversions, page views and transactions.

    Cleaned scores have at most 1,001 distinct values, so the trends pre-aggregate to at most that
    many rows per country before the join with each country's distinct conversion counts.
    """
    conversions = unnest_totals(mart.ads).groupBy("country", "conversions").count()
    variables = ["score", "conversions", *TRAFFIC_TOTALS]
    weighted_rows = (
        mart.trend_weights(["score"])
        .join(conversions, "country", "left")
        .join(mart.traffic, "country", "left")
        .select(*variables, (col("weight") * coalesce("count", lit(1))).alias("copies"))
    )
    return weighted_pairwise_corr(weighted_rows, variables, "copies").drop("pair_count")


def summarize_missing_scores(mart: AdMart) -> DataFrame:
    """Return the count and percentage of analysis rows with imputed versus observed scores."""
    trend_counts = mart.with_fanout(mart.tallies)
    row_count = col("trend_rows") * col("geo_copies") * coalesce("ad_copies", lit(1))
    is_imputed = col("score_null")
    count_exprs = {
        "missing": F.sum(row_count * is_imputed),
        "present": F.sum(row_count * (1 - is_imputed)),
    }
    shares = aggregate_shares(trend_counts, [], count_exprs, "score_state", "row_count")
    return shares.withColumn("share_pct", F.round("share_pct", 1))


def estimate_country_count(mart: AdMart) -> DataFrame:
    """Estimate the number of distinct countries with both trends and ads."""
    trend_countries = mart.tallies.select(
        col("country_name").alias("country")
    ).distinct()
    matched_countries = (
        mart.ads.select("country")
        .distinct()
        .join(trend_countries, "country", "left_semi")
    )
    return matched_countries.agg(approx_distinct(col("country")).alias("country_num"))
