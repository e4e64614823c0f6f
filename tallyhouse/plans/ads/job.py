"""Ad pipeline that builds the analysis table, its reports and two models from six raw sources."""

from __future__ import annotations

from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.operators.quality import row_counts
from tallyhouse.plans.ads import conversions, ingest, performance, reports, trends
from tallyhouse.plans.ads.geo import count_targets
from tallyhouse.plans.ads.mart import AdMart
from tallyhouse.plans.sessions.transforms import traffic_by_country
from tallyhouse.session import run_concurrently
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.delimited import SINGLE_LINE, Dialect
from tallyhouse.sources.warehouse import ResumableWarehouse, Warehouse, compute_run_key

COUNTED_TABLES = (
    "clean_trends",
    "country_traffic",
    "geo_coverage",
    "ad_info",
    "integrated_ads",
)
# Spark SQL query that summarizes the outputs of this job and the session job by country.
COUNTRY_OVERVIEW = """
SELECT country, sum(session_count) AS session_count, sum(analysis_rows) AS analysis_rows,
       sum(log_rows) AS log_rows, sum(ad_rows) AS ad_rows, max(week) AS last_week,
       max(log_time) AS last_log_time, max(conversions) AS max_conversions
FROM (
    SELECT country, session_count, 0, 0, 0, NULL, NULL, NULL FROM country_session_counts
    UNION ALL
    SELECT country, 0, count(*), 0, 0, max(week_start), NULL, NULL FROM integrated_ads GROUP BY 1
    UNION ALL
    SELECT country, 0, 0, count(*), 0, NULL, max(log_time), NULL FROM customer_logs GROUP BY 1
    UNION ALL
    SELECT ad_performance.country, 0, 0, 0, count(*), NULL, NULL, max(ad_performance.conversions)
    FROM ad_performance AS ads GROUP BY 1
) AS parts (country, session_count, analysis_rows, log_rows, ad_rows, week, log_time, conversions)
GROUP BY country
"""


@dataclass(frozen=True)
class AdSources:
    """Input paths. ``ad_performance`` and ``customer_logs`` are CSV; the rest are Parquet."""

    search_trends: str
    geo_targets: str
    geo_mapping: str
    web_sessions: str
    ad_performance: str
    customer_logs: str


def run_ad_job(
    warehouse: Warehouse,
    sources: AdSources,
    week: date = reports.REPORT_WEEK,
    dialect: Dialect = SINGLE_LINE,
    dashboard: bool = False,
) -> DataFrame:
    """Run the full pipeline and return the row counts of the cleaned and integrated tables.

    Models and their input and output tables are written to a separate namespace.
    A rerun on the same files reuses completed tables and builds the rest, so changing ``week``
    rebuilds only the reports, and enabling ``dashboard`` builds only the dashboard tables.
    """
    spark = warehouse.spark
    run_warehouse = ResumableWarehouse(
        warehouse, compute_run_key(spark, list(astuple(sources)), dialect)
    )
    mart = write_mart(run_warehouse, sources, dialect)

    def integrate_and_train() -> None:
        run_warehouse.replace("integrated_ads", mart.integrated)
        model_warehouse = run_warehouse.annex("model")
        train_and_save_models(
            model_warehouse,
            conversions.create_split_views(
                model_warehouse, run_warehouse.name("integrated_ads")
            ),
        )

    run_concurrently(
        spark,
        integrate_and_train,
        lambda: write_reports(run_warehouse.depending_on(week), mart, week),
    )
    if dashboard:
        write_dashboard_tables(run_warehouse, mart)
    return row_counts({table: run_warehouse.read(table) for table in COUNTED_TABLES})


def write_mart(
    warehouse: Warehouse, sources: AdSources, dialect: Dialect = SINGLE_LINE
) -> AdMart:
    """Ingest the CSV sources and write each cleaned table as soon as its inputs are ready."""
    spark = warehouse.spark

    def read_source(name: str) -> DataFrame:
        return read_dataset(spark, getattr(sources, name), name)

    def write_trends() -> tuple[DataFrame, DataFrame]:
        raw_trends = read_source("search_trends")
        trend_counts = warehouse.replace(
            "trend_tallies", trends.count_trend_rows(raw_trends)
        )
        clean_trends = warehouse.replace(
            "clean_trends", trends.clean_scores(raw_trends, trend_counts)
        )
        return clean_trends, trends.clean_scores(trend_counts, trend_counts)

    def write_ads() -> DataFrame:
        totals, log_counts = run_concurrently(
            spark,
            lambda: ingest.ingest_totals(warehouse, sources.ad_performance, dialect),
            lambda: ingest.ingest_and_count_logs(
                warehouse, sources.customer_logs, dialect
            ),
        )
        action_counts = performance.count_actions(log_counts, weight="lines")
        return warehouse.replace(
            "ad_info", lambda: performance.join_action_counts(totals, action_counts)
        )

    coverage = count_targets(read_source("geo_targets"), read_source("geo_mapping"))
    (clean_trends, trend_counts), geo, ads, traffic = run_concurrently(
        spark,
        write_trends,
        lambda: warehouse.replace("geo_coverage", coverage),
        write_ads,
        lambda: warehouse.replace(
            "country_traffic", traffic_by_country(read_source("web_sessions"))
        ),
    )
    return AdMart(clean_trends, trend_counts, geo, ads, traffic)


def write_reports(warehouse: Warehouse, mart: AdMart, week: date) -> None:
    """Write the top terms, correlation, click-through rate and country count reports."""
    warehouse.replace_all(
        {
            "regional_trends": lambda: reports.get_top_rows_for_week(mart, week),
            "top_terms_by_country": lambda: reports.get_top_terms(mart),
            "ad_correlations": lambda: reports.compute_correlations(mart),
            "ctr_by_country": lambda: reports.rank_countries_by_ctr(mart),
            "ctr_by_ad": lambda: reports.rank_ads_by_ctr(mart),
            "ctr_overall": lambda: reports.mean_ctr(mart),
            "approx_country_count": lambda: reports.estimate_country_count(mart),
        }
    )


def write_dashboard_tables(warehouse: Warehouse, mart: AdMart) -> None:
    """Write the dashboard breakdowns that supplement the tables from `write_reports`."""
    top_terms = warehouse.read("top_terms_by_country")
    warehouse.replace_all(
        {
            "ctr_by_region": lambda: reports.mean_ctr(mart, ad_keys=["region_id"]),
            "ctr_by_week": lambda: reports.mean_ctr(mart, trend_keys=["week_start"]),
            "term_drilldown": lambda: reports.drill_down_top_terms(mart, top_terms),
            "distinct_country_terms": lambda: trends.get_distinct_country_terms(
                mart.trends
            ),
            "missing_score_share": lambda: reports.summarize_missing_scores(mart),
        }
    )


def train_and_save_models(warehouse: Warehouse, split_df: DataFrame) -> None:
    """Write the examples, train and save both conversion models, and write their error metrics."""
    examples = conversions.write_labeled_examples(warehouse, split_df)
    models = conversions.train(warehouse, examples.train)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            "conversion_metrics", conversions.evaluate_models(models, examples.test)
        ),
        lambda: conversions.write_errors_by_ad(
            warehouse, models, examples.test, replace=True
        ),
    )
