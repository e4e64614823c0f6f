"""Check the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from tallyhouse.plans.activity import queries as activity
from tallyhouse.plans.activity.log import parse_log
from tallyhouse.plans.ads import queries as ads
from tallyhouse.plans.ads import trends
from tallyhouse.plans.ads.ingest import parse_logs_with_valid_time
from tallyhouse.plans.flights import ingest
from tallyhouse.plans.flights import queries as flights
from tallyhouse.plans.flights.records import ARRIVALS, DEPARTURES
from tallyhouse.plans.flights.routes import DEFAULT_ROUTE, join_route_flights
from tallyhouse.sources.datasets import load
from tests.helpers import get_query_plan, settings

# The JVM does not JIT-compile methods above this bytecode size, so they run several times slower.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.mark.parametrize(
    "query",
    [
        activity.login_activity,
        activity.login_ranks,
        activity.cells_by_position,
        ads.country_reach,
        ads.ctr_overall,
        ads.missing_score_share,
        ads.regional_trends,
        ads.weekly_top_terms,
        flights.delay_correlations,
        flights.route_match_audit,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, sample_dir, query):
    plan = get_query_plan(query(spark, sample_dir))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_clean_scores_plan_has_no_joins(spark, sample_dir):
    assert "Join" not in get_query_plan(
        trends.clean_scores(load(spark, sample_dir, "search_trends"))
    )


def test_ctr_by_ad_prunes_unused_columns(spark, sample_dir):
    read_schemas = " ".join(
        re.findall("ReadSchema: .*", get_query_plan(ads.ctr_by_ad(spark, sample_dir)))
    )
    assert "country_name" in read_schemas
    assert not re.search("term|score|log_time|totals", read_schemas)


@pytest.mark.parametrize(
    "query", [ads.ctr_by_ad, ads.ctr_by_week, ads.missing_score_share]
)
def test_count_based_reports_do_not_rescan_trends(spark, sample_dir, query):
    assert not any(
        "search_trends" in path for path in query(spark, sample_dir).inputFiles()
    )


def test_timestamp_is_parsed_once_even_when_used_in_filter(spark, sample_dir):
    for df in (
        parse_log(load(spark, sample_dir, "activity_log")),
        parse_logs_with_valid_time(load(spark, sample_dir, "customer_logs")),
        ads.weekly_ads_and_trends(spark, sample_dir),
    ):
        assert get_query_plan(df).count("RLIKE") == 1


def test_term_sketches_are_built_once_for_all_grains(spark, sample_dir):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert (
            get_query_plan(ads.approx_term_counts(spark, sample_dir)).count(
                "ReadSchema"
            )
            == 1
        )


def test_route_departures_prune_partitions_by_airport(spark, warehouse, sample_dir):
    departures_df = ingest.publish(
        warehouse, load(spark, sample_dir, "flight_departures"), DEPARTURES
    )
    assert re.search(
        "PartitionFilters: .*ATL",
        get_query_plan(DEFAULT_ROUTE.departures(departures_df)),
    )


def test_route_arrivals_are_not_broadcast(spark, warehouse, sample_dir):
    flight_dfs = (
        ingest.publish(
            warehouse, load(spark, sample_dir, f"flight_{direction.table}"), direction
        )
        for direction in (DEPARTURES, ARRIVALS)
    )
    assert "Broadcast" not in get_query_plan(join_route_flights(*flight_dfs))


def test_flight_validation_codegen_stays_below_jit_limit(spark, sample_dir, capsys):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        flights.route_delay_summary(spark, sample_dir).explain("codegen")
        DEPARTURES.checked(load(spark, sample_dir, "flight_departures")).explain(
            "codegen"
        )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT
