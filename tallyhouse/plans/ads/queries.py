"""Standalone ad queries over a data directory. Tables and models go to a scratch warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.splitting import TrainTestSplit
from tallyhouse.plans.ads import conversions, ingest, performance, reports, trends
from tallyhouse.plans.ads.geo import count_targets
from tallyhouse.plans.ads.mart import AdMart, build_mart
from tallyhouse.plans.ads.performance import (
    ActionCounter,
    count_actions,
    count_each_action,
    unnest_totals,
)
from tallyhouse.plans.sessions.transforms import traffic_by_country
from tallyhouse.sources.datasets import load
from tallyhouse.sources.files import materialize
from tallyhouse.sources.warehouse import (
    PARQUET,
    ORC_ZSTD,
    ScratchWarehouse,
    StorageSpec,
)


def _load_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "search_trends")


def _load_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.parse_logs(load(spark, data_dir, "customer_logs"))


def _load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.parse_nested_totals(load(spark, data_dir, "ad_performance"))


def _load_geo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_targets(
        load(spark, data_dir, "geo_targets"), load(spark, data_dir, "geo_mapping")
    )


def _load_country_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_by_country(load(spark, data_dir, "web_sessions"))


def _store(table: str, rows: DataFrame, storage: StorageSpec = PARQUET) -> DataFrame:
    return ScratchWarehouse(rows.sparkSession, "ads").replace(table, rows, storage)


def _load_mart(
    spark: SparkSession,
    data_dir: str,
    count: ActionCounter = count_actions,
    tally_by: Sequence[str] = ("score",),
) -> AdMart:
    loaders = (
        _load_trends,
        _load_geo_coverage,
        _load_totals,
        _load_logs,
        _load_country_traffic,
    )
    return build_mart(*(loader(spark, data_dir) for loader in loaders), count, tally_by)


def _load_conversion_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversions.assign_train_test_split(_load_mart(spark, data_dir).integrated())


def trend_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, null count, min, max and mean of the search scores."""
    return trends.score_stats(_load_trends(spark, data_dir))


def clean_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the trends with scores scaled and missing scores imputed and flagged."""
    return _store("clean_trends", trends.clean_scores(_load_trends(spark, data_dir)))


def sample_trends(
    spark: SparkSession, data_dir: str, fraction: float = trends.SAMPLE_FRACTION
) -> DataFrame:
    """Write and return a random sample of the cleaned trends for exploratory analysis."""
    return _store(
        "sample_trends", trends.sample(_load_trends(spark, data_dir), fraction)
    )


def distinct_country_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct terms per country, for use as dashboard filter values."""
    return trends.get_distinct_country_terms(_load_trends(spark, data_dir))


def weekly_top_terms(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top k terms by score for each country and week."""
    return trends.get_weekly_top_terms(_load_trends(spark, data_dir), k)


def approx_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct term counts per country and week, per country, and overall."""
    return trends.estimate_term_counts(_load_trends(spark, data_dir))


def country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's search interest and traffic, and whether any ads reach it."""
    loaders = (_load_trends, _load_totals, _load_logs, _load_country_traffic)
    return trends.join_ad_presence(*(loader(spark, data_dir) for loader in loaders))


def weekly_ads_and_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search interest and ad action counts per country and week."""
    return trends.join_weekly_ad_actions(
        _load_trends(spark, data_dir), _load_logs(spark, data_dir)
    )


def geo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the counts of targetable cities and regions per country."""
    return _store("geo_coverage", _load_geo_coverage(spark, data_dir))


def ad_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ads with their click-through rate (CTR) and action counts."""
    ads = performance.join_action_counts(
        _load_totals(spark, data_dir), count_actions(_load_logs(spark, data_dir))
    )
    return unnest_totals(_store("ad_info", ads))


def ad_performance_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ad totals rows excluded from all reports, with the column that failed to parse."""
    return ingest.get_rejected_totals(load(spark, data_dir, "ad_performance"))


def ad_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the join between ads and logs for unmatched keys on either side."""
    return performance.audit_join(
        _load_totals(spark, data_dir), _load_logs(spark, data_dir)
    )


def integrated_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the analysis table: trends joined to targets, ads and traffic by country."""
    return unnest_totals(
        _store("integrated_ads", _load_mart(spark, data_dir).integrated())
    )


def integrated_ads_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the analysis table by action type, joining targets on country name."""
    df = _load_mart(spark, data_dir, count_each_action).integrated(
        geo_key="country_name"
    )
    return _store("integrated_ads_by_action", unnest_totals(df), ORC_ZSTD)


def regional_trends(
    spark: SparkSession, data_dir: str, week: date = reports.REPORT_WEEK, k: int = 5
) -> DataFrame:
    """Return each country's top k analysis rows by score for the given week."""
    return reports.get_top_rows_for_week(_load_mart(spark, data_dir), week, k)


def top_terms_by_country(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    ad_id: str | None = None,
    term: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Return the top k terms per country among the analysis rows that match the filters."""
    return reports.get_top_terms(
        _load_mart(spark, data_dir).filtered(ad_id, term, country), k
    )


def term_drilldown(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    ad_id: str | None = None,
    term: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Apply the filters, then break down each country's top k terms by ad and week."""
    mart = _load_mart(spark, data_dir).filtered(ad_id, term, country)
    # Materialize the ads: the ranking and the breakdown both use them, and they require a log scan.
    mart = replace(mart, ads=materialize(mart.ads, "ads"))
    return reports.drill_down_top_terms(
        mart, _store("top_terms_by_country", reports.get_top_terms(mart, k))
    )


def ad_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of score, conversions, page views and transactions."""
    return reports.compute_correlations(_load_mart(spark, data_dir))


def ctr_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by descending mean CTR."""
    return reports.rank_countries_by_ctr(_load_mart(spark, data_dir, tally_by=[]))


def ctr_by_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ads by descending mean CTR."""
    return reports.rank_ads_by_ctr(_load_mart(spark, data_dir, tally_by=[]))


def ctr_by_region(
    spark: SparkSession,
    data_dir: str,
    ad_id: str | None = None,
    term: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Return the mean CTR per ad region over the rows that match the filters."""
    mart = _load_mart(spark, data_dir, tally_by=[]).filtered(ad_id, term, country)
    return reports.mean_ctr(mart, ad_keys=["region_id"]).drop("row_count")


def region_dashboard_rates(
    spark: SparkSession,
    data_dir: str,
    ad_id: str | None = None,
    term: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Return mean CTR per region and dashboard filter combination, within the given filters."""
    mart = _load_mart(spark, data_dir, tally_by=["term"]).filtered(ad_id, term, country)
    return reports.build_ctr_cube(mart)


def ctr_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean CTR per trend week."""
    mart = _load_mart(spark, data_dir, tally_by=["week_start"])
    return reports.mean_ctr(mart, trend_keys=["week_start"]).drop("row_count")


def ctr_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean CTR over all analysis rows, as a baseline for the other CTR reports."""
    return reports.mean_ctr(_load_mart(spark, data_dir, tally_by=[]))


def missing_score_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of analysis rows with an imputed score."""
    return reports.summarize_missing_scores(_load_mart(spark, data_dir))


def approx_country_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of countries with ads in the analysis table."""
    return reports.estimate_country_count(_load_mart(spark, data_dir, tally_by=[]))


def conversion_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the analysis rows with their train/test assignment."""
    warehouse = ScratchWarehouse(spark, "ads")
    return conversions.write_split_tables(
        warehouse, _load_conversion_split(spark, data_dir)
    ).full


def conversion_split_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sizes of the training and test sets."""
    return conversions.summarize_split_sizes(_load_conversion_split(spark, data_dir))


def conversion_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both conversion models, and return their weights."""
    warehouse = ScratchWarehouse(spark, "ads")
    examples = conversions.write_labeled_examples(
        warehouse, _load_conversion_split(spark, data_dir)
    )
    return conversions.get_model_weights(
        spark, conversions.train(warehouse, examples.train)
    )


def conversion_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the simple and complex conversion models, and return their test errors."""
    warehouse = ScratchWarehouse(spark, "ads")
    examples = conversions.write_labeled_examples(
        warehouse, _load_conversion_split(spark, data_dir)
    )
    return conversions.evaluate_models(
        conversions.train(warehouse, examples.train), examples.test
    )


def conversion_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each conversion model's test error per ad."""
    warehouse = ScratchWarehouse(spark, "ads")
    examples = conversions.write_labeled_examples(
        warehouse, _load_conversion_split(spark, data_dir)
    )
    models = conversions.train(warehouse, examples.train)
    return conversions.write_errors_by_ad(warehouse, models, examples.test)


def conversion_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both models, and return the test rows with their predictions."""
    warehouse = ScratchWarehouse(spark, "ads")
    split_df = _load_conversion_split(spark, data_dir)
    models = conversions.train(
        warehouse, conversions.write_labeled_examples(warehouse, split_df).train
    )
    return conversions.predict(
        models, TrainTestSplit.of(split_df).test.drop("sample_num")
    )


def conversion_models_unseen_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' error per ad, with 20% of the ads held out from training."""
    return conversions.evaluate_on_unseen_ads(_load_mart(spark, data_dir))
