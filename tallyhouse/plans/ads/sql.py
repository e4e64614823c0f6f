"""DuckDB SQL equivalents of the ad queries, defined over the raw tables.

The reports query the full analysis table, which the Spark jobs avoid building.
"""

from itertools import combinations

from tallyhouse.plans.sessions.sql import (
    COUNTRY_SESSION_COUNTS_SQL,
    COUNTRY_TRAFFIC_SQL,
)
from tallyhouse.plans.sql_parts import utc_timestamp_sql, empty_to_null_sql

TYPED_CUSTOMER_LOGS_SQL = f"""
SELECT * REPLACE ({utc_timestamp_sql("log_time")} AS log_time) FROM {empty_to_null_sql("customer_logs")}
"""


def _parse_integer_sql(expr: str, quantifier: str) -> str:
    return (
        rf"try_cast(regexp_extract({expr}, '^ *([+-]?\d{quantifier}) *$', 1) AS BIGINT)"
    )


PARSED_AD_TOTALS_SQL = f"""
SELECT * REPLACE (
    {_parse_integer_sql("impressions", "{1,18}")} AS impressions,
    {_parse_integer_sql("clicks", "{1,18}")} AS clicks,
    {_parse_integer_sql("conversions", "{1,18}")} AS conversions
)
FROM {empty_to_null_sql("ad_performance")}
"""

ACCEPTED_AD_TOTALS_SQL = f"""
SELECT * FROM ({PARSED_AD_TOTALS_SQL})
WHERE impressions IS NOT NULL AND clicks IS NOT NULL AND conversions IS NOT NULL
"""

REJECTED_AD_TOTALS_SQL = f"""
SELECT * EXCLUDE (bad),
       ['impressions', 'clicks', 'conversions'][list_position(bad, true)] AS bad_column,
       [impressions, clicks, conversions][list_position(bad, true)] AS bad_value,
       list_sum(bad::INT[])::BIGINT AS bad_count
FROM (
    SELECT *, list_transform(
        [impressions, clicks, conversions], lambda field: {_parse_integer_sql("field", "{1,18}")} IS NULL
    ) AS bad
    FROM ad_performance
)
WHERE list_contains(bad, true)
"""

# Compute scores in integer tenths and thousandths so that halfway values round exactly.
_SCORE_STATS = """
SELECT count(*) AS row_count, count(*) - count(score) AS missing_count,
       min(score) AS min_score, max(score) AS max_score,
       sign(sum(score)) * ((20 * abs(sum(score)) + count(score)) // (2 * count(score))) AS tenths
FROM search_trends
"""

TREND_SCORE_STATS_SQL = f"""
SELECT * EXCLUDE (tenths), tenths / 10 AS mean_score FROM ({_SCORE_STATS})
"""

CLEAN_TRENDS_SQL = f"""
WITH stats AS (
    SELECT tenths, min_score::HUGEINT AS low, nullif(max_score - low, 0) AS span
    FROM ({_SCORE_STATS})
)
SELECT country_code, country_name, term, week_start,
       ((200 * (coalesce(10 * score::HUGEINT, s.tenths) - 10 * s.low) + s.span) // (2 * s.span))
           / 1000 AS score,
       (raw.score IS NULL)::BIGINT AS score_null
FROM (SELECT *, (SELECT stats FROM stats) AS s FROM search_trends) raw
"""

DISTINCT_COUNTRY_TERMS_SQL = (
    "SELECT DISTINCT country_code, country_name, term FROM search_trends"
)

_NON_NULL_KEY_TRENDS = """
SELECT * FROM search_trends
WHERE country_name IS NOT NULL AND week_start IS NOT NULL AND term IS NOT NULL
"""

WEEKLY_TOP_TERMS_SQL = f"""
SELECT country_name, week_start, term, max(score) AS best_score,
       rank() OVER (PARTITION BY country_name, week_start ORDER BY best_score DESC) AS term_rank
FROM ({_NON_NULL_KEY_TRENDS})
WHERE score IS NOT NULL
GROUP BY country_name, week_start, term
QUALIFY term_rank <= 5
"""

EXACT_TERM_COUNTS_SQL = f"""
SELECT CASE grouping(country_name, week_start) WHEN 0 THEN 'week' WHEN 1 THEN 'country'
       ELSE 'all' END AS grain,
       country_name, week_start, count(DISTINCT term) AS term_num
FROM ({_NON_NULL_KEY_TRENDS})
GROUP BY ROLLUP (country_name, week_start)
"""

GEO_COVERAGE_SQL = f"""
SELECT country_code, target_country_region AS country_name,
       count(DISTINCT target_city) AS target_city_num,
       count(DISTINCT target_region) AS target_region_num
FROM geo_mapping
LEFT JOIN geo_targets ON {_parse_integer_sql("criteria_id", "+")} = {_parse_integer_sql("ads_criteria_id", "+")}
GROUP BY ALL
"""

_ACTION_COUNTS = """
count(*) FILTER (user_action = 'click') AS click_num,
count(*) FILTER (user_action = 'view') AS view_num,
count(*) FILTER (user_action = 'purchase') AS purchase_num
"""


def _ads_with_counts_sql(counts_sql: str) -> str:
    return f"""
    SELECT ad_id, country, region_id, impressions, clicks, conversions,
           clicks / nullif(impressions, 0) AS ctr, logged.* EXCLUDE (ad_id, country)
    FROM ({ACCEPTED_AD_TOTALS_SQL})
    JOIN (SELECT ad_id, country, {counts_sql} FROM ({TYPED_CUSTOMER_LOGS_SQL}) GROUP BY ALL) logged
    USING (ad_id, country)
    """


def _integrated_ads_sql(ads_sql: str, geo_key: str) -> str:
    return f"""
    SELECT trend.* EXCLUDE (country_name), target_city_num, target_region_num, ad.*,
           pageviews, transactions
    FROM ({CLEAN_TRENDS_SQL}) trend
    LEFT JOIN ({GEO_COVERAGE_SQL}) geo ON geo.{geo_key} = trend.{geo_key}
    LEFT JOIN ({ads_sql}) ad ON ad.country = trend.country_name
    LEFT JOIN ({COUNTRY_TRAFFIC_SQL}) traffic ON traffic.country = trend.country_name
    """


AD_INFO_SQL = _ads_with_counts_sql(_ACTION_COUNTS)
INTEGRATED_ADS_SQL = _integrated_ads_sql(AD_INFO_SQL, "country_code")
INTEGRATED_ADS_BY_ACTION_SQL = _integrated_ads_sql(
    _ads_with_counts_sql("user_action, count(*) AS action_num"), "country_name"
)

DAILY_AD_ACTIONS_SQL = f"""
SELECT ad_id, log_time::DATE AS log_date, {_ACTION_COUNTS}
FROM (SELECT DISTINCT * FROM ({TYPED_CUSTOMER_LOGS_SQL}))
WHERE ad_id IS NOT NULL AND log_time IS NOT NULL
GROUP BY ALL
"""

AD_JOIN_AUDIT_SQL = f"""
WITH ads AS (SELECT ad_id, country, count(*) AS n FROM ({ACCEPTED_AD_TOTALS_SQL}) GROUP BY ALL),
logs AS (SELECT ad_id, country, count(*) AS n FROM ({TYPED_CUSTOMER_LOGS_SQL}) GROUP BY ALL),
sides AS (
    SELECT coalesce(ads.ad_id, logs.ad_id) AS ad_id, coalesce(ads.country, logs.country) AS country,
           coalesce(ads.n, 0) AS ad_rows, coalesce(logs.n, 0) AS log_rows
    FROM ads FULL JOIN logs
      ON ads.ad_id IS NOT DISTINCT FROM logs.ad_id AND ads.country IS NOT DISTINCT FROM logs.country
)
SELECT *, CASE WHEN ad_id IS NULL OR country IS NULL THEN 'no_key' WHEN log_rows = 0 THEN 'no_logs'
               WHEN ad_rows = 0 THEN 'no_ad' ELSE 'matched' END AS status
FROM sides
"""

COUNTRY_REACH_SQL = f"""
WITH interest AS (
    SELECT country_name, count(*) AS trend_rows, count(DISTINCT term) AS term_count
    FROM search_trends
    WHERE country_name IS NOT NULL
    GROUP BY ALL
), presence AS (SELECT country, count(DISTINCT ad_id) AS n FROM ({AD_INFO_SQL}) GROUP BY ALL)
SELECT interest.*, coalesce(n, 0) AS ad_count, pageviews, transactions, n IS NOT NULL AS reached
FROM interest
LEFT JOIN presence ON presence.country = country_name
LEFT JOIN ({COUNTRY_TRAFFIC_SQL}) traffic ON traffic.country = country_name
"""

WEEKLY_ADS_AND_TRENDS_SQL = f"""
WITH interest AS (
    SELECT country_name, week_start, avg(score) AS mean_score
    FROM search_trends
    WHERE country_name IS NOT NULL AND week_start IS NOT NULL
    GROUP BY ALL
)
SELECT interest.*, {_ACTION_COUNTS}
FROM interest
LEFT JOIN ({TYPED_CUSTOMER_LOGS_SQL})
  ON country = country_name AND log_time::DATE - dayofweek(log_time)::INT = week_start
GROUP BY ALL
"""

REGIONAL_TRENDS_SQL = f"""
SELECT term, country, score
FROM ({INTEGRATED_ADS_SQL})
WHERE week_start = DATE '2024-12-01' AND country IS NOT NULL
QUALIFY rank() OVER (PARTITION BY country ORDER BY score DESC NULLS LAST) <= 5
"""

_SCORE_SUM = "sum(round(score * 1000)::BIGINT) / 1000"

TOP_TERMS_BY_COUNTRY_SQL = f"""
SELECT country, term, {_SCORE_SUM} AS score_sum,
       rank() OVER (PARTITION BY country ORDER BY score_sum DESC) AS term_rank
FROM ({INTEGRATED_ADS_SQL})
WHERE country IS NOT NULL AND term IS NOT NULL AND score IS NOT NULL
GROUP BY country, term
QUALIFY term_rank <= 10
"""

TERM_DRILLDOWN_SQL = f"""
SELECT country, term, ad_id, week_start, term_rank, {_SCORE_SUM} AS score_sum, count(*) AS row_count
FROM ({INTEGRATED_ADS_SQL})
JOIN (SELECT country, term, term_rank FROM ({TOP_TERMS_BY_COUNTRY_SQL})) USING (country, term)
WHERE score IS NOT NULL
GROUP BY ALL
"""

_ROWS_WITH_CTR = (
    f"(SELECT *, ctr AS rate FROM ({INTEGRATED_ADS_SQL}) WHERE ctr IS NOT NULL)"
)

CTR_BY_COUNTRY_SQL = f"""
SELECT country, round(favg(rate)::DECIMAL(38, 11), 2)::DOUBLE AS ctr
FROM {_ROWS_WITH_CTR}
GROUP BY country
ORDER BY favg(rate) DESC
"""
CTR_BY_AD_SQL = f"SELECT ad_id, favg(rate) AS ctr FROM {_ROWS_WITH_CTR} GROUP BY ad_id ORDER BY 2 DESC"
CTR_BY_REGION_SQL = (
    f"SELECT region_id, favg(rate) AS ctr FROM {_ROWS_WITH_CTR} GROUP BY region_id"
)
REGION_DASHBOARD_RATES_SQL = f"""
SELECT ad_id, term, country, region_id, count(*) AS row_count, favg(rate) AS ctr
FROM {_ROWS_WITH_CTR}
GROUP BY region_id, CUBE (ad_id, term, country)
HAVING term IS NOT NULL OR grouping(term) = 1
"""
CTR_BY_WEEK_SQL = (
    f"SELECT week_start, favg(rate) AS ctr FROM {_ROWS_WITH_CTR} GROUP BY week_start"
)
CTR_OVERALL_SQL = (
    f"SELECT count(*) AS row_count, favg(rate) AS ctr FROM {_ROWS_WITH_CTR}"
)

_VARIABLE_PAIRS = " UNION ALL ".join(
    f"""SELECT '{x}' AS var1, '{y}' AS var2,
        CASE WHEN count(DISTINCT {x}) > 1 AND count(DISTINCT {y}) > 1
        THEN round(corr({x}, {y}), 4) ELSE 0 END AS corr
    FROM integrated WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""
    for x, y in combinations(("score", "conversions", "pageviews", "transactions"), 2)
)

AD_CORRELATIONS_SQL = f"WITH integrated AS ({INTEGRATED_ADS_SQL}) {_VARIABLE_PAIRS}"

MISSING_SCORE_SHARE_SQL = f"""
WITH counted AS (
    SELECT count(*) FILTER (score_null = 1) AS missing, count(*) AS total
    FROM ({INTEGRATED_ADS_SQL})
), states AS (
    SELECT unnest(['missing', 'present', 'total']) AS score_state,
           unnest([missing, total - missing, total]) AS row_count, nullif(total, 0) AS whole
    FROM counted
)
SELECT score_state, row_count, ((2000 * row_count + whole) // (2 * whole)) / 10 AS share_pct
FROM states
"""

EXACT_COUNTRY_COUNT_SQL = f"""
SELECT count(DISTINCT country) AS country_num FROM ({INTEGRATED_ADS_SQL})
"""

AD_ANALYSIS_RUN_SQL = f"""
SELECT 'clean_trends' AS stage, count(*) AS row_count FROM ({CLEAN_TRENDS_SQL})
UNION ALL SELECT 'country_traffic', count(*) FROM ({COUNTRY_TRAFFIC_SQL})
UNION ALL SELECT 'geo_coverage', count(*) FROM ({GEO_COVERAGE_SQL})
UNION ALL SELECT 'ad_info', count(*) FROM ({AD_INFO_SQL})
UNION ALL SELECT 'integrated_ads', count(*) FROM ({INTEGRATED_ADS_SQL})
"""

COUNTRY_OVERVIEW_SQL = f"""
SELECT country, coalesce(sum(session_count), 0)::BIGINT AS session_count,
       count(*) FILTER (kind = 'analysis') AS analysis_rows,
       count(*) FILTER (kind = 'log') AS log_rows, count(*) FILTER (kind = 'ad') AS ad_rows,
       max(week_start) AS last_week, max(log_time) AS last_log_time,
       max(conversions) AS max_conversions
FROM (
    FROM ({COUNTRY_SESSION_COUNTS_SQL})
    UNION ALL BY NAME SELECT country, 'analysis' AS kind, week_start FROM ({INTEGRATED_ADS_SQL})
    UNION ALL BY NAME SELECT country, 'log' AS kind, log_time FROM ({TYPED_CUSTOMER_LOGS_SQL})
    UNION ALL BY NAME SELECT country, 'ad' AS kind, conversions FROM ({ACCEPTED_AD_TOTALS_SQL})
)
GROUP BY country
"""
