from collections import Counter

import pytest
from pyspark.sql.functions import input_file_name

from tallyhouse.operators.scoring import score_table
from tallyhouse.plans.ads import ingest, queries, sql
from tallyhouse.plans.ads.job import AdSources, run_ad_job
from tallyhouse.plans.ads.performance import unnest_totals
from tallyhouse.plans.sql_parts import empty_to_null_sql
from tallyhouse.sources.datasets import (
    AD_PERFORMANCE_FIELDS,
    CUSTOMER_LOG_FIELDS,
    dataset_path,
)
from tallyhouse.sources.delimited import MULTILINE
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples, run_sql
from tests.helpers import reopen_warehouse, stopping_at, write_csv_file
from tests.odd_tables import generate_edge_case_rows, write_tables

AD_TOTALS_CSV_SQL = empty_to_null_sql("ad_performance")
REFERENCE_SQL = {
    queries.trend_score_stats: sql.TREND_SCORE_STATS_SQL,
    queries.clean_trends: sql.CLEAN_TRENDS_SQL,
    queries.distinct_country_terms: sql.DISTINCT_COUNTRY_TERMS_SQL,
    queries.weekly_top_terms: sql.WEEKLY_TOP_TERMS_SQL,
    queries.country_reach: sql.COUNTRY_REACH_SQL,
    queries.weekly_ads_and_trends: sql.WEEKLY_ADS_AND_TRENDS_SQL,
    queries.geo_coverage: sql.GEO_COVERAGE_SQL,
    queries.ad_info: sql.AD_INFO_SQL,
    queries.ad_performance_rejects: sql.REJECTED_AD_TOTALS_SQL,
    queries.ad_join_audit: sql.AD_JOIN_AUDIT_SQL,
    queries.integrated_ads: sql.INTEGRATED_ADS_SQL,
    queries.integrated_ads_by_action: sql.INTEGRATED_ADS_BY_ACTION_SQL,
    queries.regional_trends: sql.REGIONAL_TRENDS_SQL,
    queries.top_terms_by_country: sql.TOP_TERMS_BY_COUNTRY_SQL,
    queries.term_drilldown: sql.TERM_DRILLDOWN_SQL,
    queries.ad_correlations: sql.AD_CORRELATIONS_SQL,
    queries.ctr_by_country: sql.CTR_BY_COUNTRY_SQL,
    queries.ctr_by_ad: sql.CTR_BY_AD_SQL,
    queries.ctr_by_region: sql.CTR_BY_REGION_SQL,
    queries.region_dashboard_rates: sql.REGION_DASHBOARD_RATES_SQL,
    queries.ctr_by_week: sql.CTR_BY_WEEK_SQL,
    queries.ctr_overall: sql.CTR_OVERALL_SQL,
    queries.missing_score_share: sql.MISSING_SCORE_SHARE_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


def test_join_fan_out_from_single_trends_file_is_distributed_across_tasks(
    spark, tmp_path
):
    # Synthetic trends, ads and actions.
    ads, actions = ("a", "b", "c"), ("click", "view")
    tables = {
        "search_trends": [
            ("NV", "Norvia", f"term {n}", None, n % 2) for n in range(2000)
        ],
        "ad_performance": [(ad, "R1", "10", "5", "1", "Norvia") for ad in ads],
        "customer_logs": [
            ("1", None, ad, action, "Norvia") for ad in ads for action in actions
        ],
    }
    result_df = queries.integrated_ads_by_action(spark, write_tables(tmp_path, tables))
    rows = result_df.select(input_file_name(), "ad_id", "user_action").collect()
    assert Counter(row[1:] for row in rows) == {
        (ad, action): 2000 for ad in ads for action in actions
    }
    assert max(Counter(row[0] for row in rows).values()) < len(rows) / 3


def test_ctr_matches_hand_calculated_values(spark, tmp_path):
    # Synthetic ads. The ad with the second-highest CTR has no logs; the last has no impressions.
    ads = [
        ("over", "R1", "200", "1500", "1", "Norvia"),
        ("silent", "R1", "100", "700", "1", "Norvia"),
        ("half", "R1", "1000", "500", "1", "Tolmark"),
        ("faint", "R2", "8800", "88", "1", "Brenesse"),
        ("unseen", "R2", "0", "5", "1", "Brenesse"),
    ]
    actions = {
        "over": ["click"],
        "half": ["view"] * 4 + ["purchase"] * 2,
        "faint": ["click", "view", "purchase"] * 2,
        "unseen": ["share"],
    }
    logs = [
        (None, None, ad[0], action, ad[-1])
        for ad in ads
        for action in actions.get(ad[0], [])
    ]
    trends = [
        ("XX", country, "term", None, 50)
        for country in ("Norvia", "Tolmark", "Brenesse")
    ]
    tables = {"ad_performance": ads, "customer_logs": logs, "search_trends": trends}
    data_dir = write_tables(tmp_path, tables)

    ad_info_df = queries.ad_info(spark, data_dir).drop(
        "country", "region_id", *ingest.COUNT_FIELDS
    )
    rows_with_ctr = [
        ("over", 7.5, 1, 0, 0),
        ("half", 0.5, 0, 4, 2),
        ("faint", 0.01, 2, 2, 2),
    ]
    assert_same_rows(ad_info_df, [*rows_with_ctr, ("unseen", None, 0, 0, 0)])
    assert to_tuples(queries.ctr_by_ad(spark, data_dir)) == [
        row[:2] for row in rows_with_ctr
    ]
    # Unweighted mean of the three CTRs. Their total clicks / total impressions would be 0.2088.
    assert_same_rows(queries.ctr_overall(spark, data_dir), [(3, 2.67)])


@pytest.mark.parametrize("query", [queries.ctr_by_country, queries.ctr_by_ad])
def test_rankings_are_sorted_by_ctr_descending(spark, sample_dir, query):
    rates = [rate for _, rate in to_tuples(query(spark, sample_dir))]
    assert rates == sorted(rates, reverse=True)


@pytest.mark.parametrize(
    "filters", [{"ad_id": "AD3"}, {"term": "term 4"}, {"country": "Norvia", "term": ""}]
)
@pytest.mark.parametrize(
    "query",
    [
        queries.top_terms_by_country,
        queries.term_drilldown,
        queries.ctr_by_region,
        queries.region_dashboard_rates,
    ],
)
def test_filters_apply_before_ranking_and_averaging(spark, odd_dir, query, filters):
    condition = " AND ".join(
        f"{column} = '{value}'" for column, value in filters.items()
    )
    filtered_sql = f"SELECT * FROM ({sql.INTEGRATED_ADS_SQL}) WHERE {condition}"
    expected_sql = REFERENCE_SQL[query].replace(sql.INTEGRATED_ADS_SQL, filtered_sql)
    assert run_sql(odd_dir, expected_sql).num_rows
    assert_matches_sql(query(spark, odd_dir, **filters), odd_dir, expected_sql)


@pytest.mark.parametrize(
    "query, exact_sql",
    [
        pytest.param(queries.approx_term_counts, sql.EXACT_TERM_COUNTS_SQL, id="terms"),
        pytest.param(
            queries.approx_country_count, sql.EXACT_COUNTRY_COUNT_SQL, id="countries"
        ),
    ],
)
def test_approx_counts_are_within_tolerance(spark, data_dir, query, exact_sql):
    exact = {row[:-1]: row[-1] for row in to_tuples(run_sql(data_dir, exact_sql))}
    estimated = {row[:-1]: row[-1] for row in to_tuples(query(spark, data_dir))}
    assert estimated == pytest.approx(exact, rel=0.03)


def test_sample_uses_same_scaling_as_full_table(spark, sample_dir):
    full_counts = Counter(to_tuples(run_sql(sample_dir, sql.CLEAN_TRENDS_SQL)))
    sample_counts = Counter(to_tuples(queries.sample_trends(spark, sample_dir, 0.05)))
    assert sample_counts <= full_counts
    assert sample_counts.total() == pytest.approx(0.05 * full_counts.total(), rel=0.15)


def test_invalid_count_in_json_record_preserves_other_fields(spark, tmp_path):
    rows = [
        (
            "a",
            '{"region_id": "R,1", "impressions": "n/a", "clicks": 2, "country": "\\"Å\\""}',
        ),
        ("b", '{"impressions": 1, "clicks": "2", "conversions": 3}'),
        ("c", "not a record"),
        ("", ""),
    ]
    path = write_csv_file(tmp_path / "packed.csv", ["ad_id", "ad_performance"], rows)
    expected = [
        ("a", "R,1", None, 2, None, '"Å"'),
        ("b", None, 1, None, 3, None),
        ("c", None, None, None, None, None),
        (None,) * 6,
    ]
    assert_same_rows(
        ingest.flatten_totals(ingest.read_json_encoded_totals(spark, path)), expected
    )


def test_interrupted_job_resumes_without_rebuilding_completed_tables(
    warehouse, odd_dir, tmp_path
):
    rows = generate_edge_case_rows()
    parquet_tables = ("search_trends", "geo_targets", "geo_mapping", "web_sessions")
    sources = AdSources(
        *(dataset_path(odd_dir, name) for name in parquet_tables),
        write_csv_file(
            tmp_path / "totals.csv", AD_PERFORMANCE_FIELDS, rows["ad_performance"]
        ),
        write_csv_file(
            tmp_path / "logs.csv", CUSTOMER_LOG_FIELDS, rows["customer_logs"]
        ),
    )
    with stopping_at("integrated_ads"):
        run_ad_job(warehouse, sources, dialect=MULTILINE)
    original_files = warehouse.read("ad_info").inputFiles()
    with stopping_at("complex_model"):
        run_ad_job(reopen_warehouse(warehouse), sources, dialect=MULTILINE)
    reopened = reopen_warehouse(warehouse)
    report_df = run_ad_job(reopened, sources, dialect=MULTILINE, dashboard=True)

    assert sorted(reopened.read("ad_info").inputFiles()) == sorted(original_files)
    for result_df, expected_sql in [
        (report_df, sql.AD_ANALYSIS_RUN_SQL),
        (reopened.read("customer_logs"), sql.TYPED_CUSTOMER_LOGS_SQL),
        (
            ingest.flatten_totals(reopened.read("ad_performance")),
            sql.ACCEPTED_AD_TOTALS_SQL,
        ),
        (unnest_totals(reopened.read("integrated_ads")), sql.INTEGRATED_ADS_SQL),
        (reopened.read("regional_trends"), sql.REGIONAL_TRENDS_SQL),
        (reopened.read("top_terms_by_country"), sql.TOP_TERMS_BY_COUNTRY_SQL),
        (reopened.read("term_drilldown"), sql.TERM_DRILLDOWN_SQL),
        (reopened.read("distinct_country_terms"), sql.DISTINCT_COUNTRY_TERMS_SQL),
        (reopened.read("missing_score_share"), sql.MISSING_SCORE_SHARE_SQL),
        (reopened.read("ctr_by_region").drop("row_count"), sql.CTR_BY_REGION_SQL),
        (reopened.read("ctr_by_week").drop("row_count"), sql.CTR_BY_WEEK_SQL),
        (reopened.read("ctr_overall"), sql.CTR_OVERALL_SQL),
        (reopened.read("ad_correlations"), sql.AD_CORRELATIONS_SQL),
        (reopened.read("ctr_by_country"), sql.CTR_BY_COUNTRY_SQL),
    ]:
        assert_matches_sql(result_df, odd_dir, expected_sql)
    quarantine_df = reopened.read("ad_performance_quarantine").drop("source_file")
    rejected_sql = sql.REJECTED_AD_TOTALS_SQL.replace(
        "ad_performance", AD_TOTALS_CSV_SQL
    )
    assert_matches_sql(ingest.get_rejected_totals(quarantine_df), odd_dir, rejected_sql)
    row_counts = (
        reopened.read(name).count()
        for name in ("ad_performance", "ad_performance_quarantine")
    )
    assert sum(row_counts) == len(rows["ad_performance"])
    assert (
        not reopened.read("customer_logs_invalid_times")
        .filter("log_time = 'soon'")
        .isEmpty()
    )

    model_warehouse = reopen_warehouse(warehouse).annex("model")
    metrics = {
        row.model: row for row in model_warehouse.read("conversion_metrics").collect()
    }
    assert len(metrics) == 2 and all(row.mae > 0 for row in metrics.values())
    test_df = (
        queries.conversion_split(reopened.spark, odd_dir)
        .filter("split = 'test'")
        .drop("split")
    )
    assert_same_rows(model_warehouse.read("conversion_rows_test"), test_df)
    scores = score_table(
        reopened.spark, reopened.location, "complex", "conversion_rows_test"
    ).first()
    assert (scores.labelled_rows, round(scores.mae, 3)) == metrics["complex"][2:4]
