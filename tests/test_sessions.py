import pytest

from tallyhouse.plans.sessions import queries, sql
from tallyhouse.plans.sessions.job import run_session_job
from tallyhouse.sources.datasets import dataset_path
from tests.compare import assert_matches_sql, to_tuples, run_sql
from tests.helpers import get_query_plan, reopen_warehouse, stopping_at

REFERENCE_SQL = {
    queries.session_snapshot: sql.SESSION_SNAPSHOT_SQL,
    queries.country_sessions: sql.COUNTRY_SESSIONS_SQL,
    queries.redacted_sessions: sql.REDACTED_SESSIONS_SQL,
    queries.masked_sessions: sql.MASKED_SESSIONS_SQL,
    queries.shareable_sessions: sql.SHAREABLE_SESSIONS_SQL,
    queries.country_traffic: sql.COUNTRY_TRAFFIC_SQL,
    queries.session_report_run: sql.SESSION_REPORT_RUN_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


def test_approx_visitor_counts_are_within_tolerance(spark, data_dir):
    exact_rows = to_tuples(run_sql(data_dir, sql.EXACT_VISITORS_BY_COUNTRY_SQL))
    approx_rows = to_tuples(queries.approx_visitors_by_country(spark, data_dir))
    expected = pytest.approx({row[:2]: row[2] for row in exact_rows}, rel=0.03)
    assert {row[:2]: row[2] for row in approx_rows} == expected


def test_country_sessions_uses_exclusive_threshold_and_sorts_descending(spark, odd_dir):
    counts = [
        count for _, count in to_tuples(queries.country_sessions(spark, odd_dir, 0))
    ]
    assert counts == sorted(counts, reverse=True)
    assert queries.country_sessions(spark, odd_dir, counts[0]).isEmpty()


def test_redacted_metrics_are_pruned_from_scan(spark, sample_dir):
    plan = get_query_plan(queries.redacted_sessions(spark, sample_dir))
    assert "EqualTo(geo_network.country,United States)" in plan
    assert "totals" not in plan


def test_rerun_after_crash_fully_replaces_previous_snapshot(
    warehouse, sample_dir, odd_dir
):
    run_session_job(warehouse, dataset_path(sample_dir, "web_sessions"))
    with stopping_at("country_session_counts"):
        run_session_job(warehouse, dataset_path(odd_dir, "web_sessions"))
    reopened_warehouse = reopen_warehouse(warehouse)
    report_df = run_session_job(
        reopened_warehouse, dataset_path(odd_dir, "web_sessions")
    )
    assert_matches_sql(report_df, odd_dir, sql.SESSION_REPORT_RUN_SQL)
    counts_df = reopened_warehouse.read("country_session_counts")
    assert_matches_sql(counts_df, odd_dir, sql.COUNTRY_SESSION_COUNTS_SQL)
