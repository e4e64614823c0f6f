"""DuckDB SQL equivalents of the session queries, run against the raw tables."""

SESSION_SNAPSHOT_SQL = """
SELECT full_visitor_id, visit_id, visit_number, visit_start_time, visit_date,
       totals.visits AS visits, totals.hits AS hits, totals.pageviews AS pageviews,
       traffic_source.medium AS medium, device.device_category AS device_category,
       geo_network.country AS country
FROM web_sessions
"""

COUNTRY_SESSION_COUNTS_SQL = """
SELECT geo_network.country AS country, count(*) AS session_count FROM web_sessions GROUP BY ALL
"""

COUNTRY_SESSIONS_SQL = f"""
SELECT * FROM ({COUNTRY_SESSION_COUNTS_SQL}) WHERE session_count > 10 ORDER BY session_count DESC
"""

REDACTED_SESSIONS_SQL = f"""
SELECT full_visitor_id, country, NULL::BIGINT AS pageviews, NULL::BIGINT AS hits
FROM ({SESSION_SNAPSHOT_SQL})
WHERE country = 'United States'
"""

_MASKED_ID = """
'***' || substr(full_visitor_id, 4, greatest(length(full_visitor_id) - 6, 0)) || '***'
"""

MASKED_SESSIONS_SQL = f"""
SELECT full_visitor_id, {_MASKED_ID} AS masked_visitor_id, visit_id, visit_date FROM web_sessions
"""

SHAREABLE_SESSIONS_SQL = f"""
SELECT {_MASKED_ID} AS masked_visitor_id, visit_id, visit_date, country,
       CASE WHEN country IS DISTINCT FROM 'United States' THEN pageviews END AS pageviews,
       CASE WHEN country IS DISTINCT FROM 'United States' THEN hits END AS hits
FROM ({SESSION_SNAPSHOT_SQL})
"""

EXACT_VISITORS_BY_COUNTRY_SQL = """
SELECT geo_network.country AS country, count(*) AS session_count,
       count(DISTINCT full_visitor_id) AS visitor_num
FROM web_sessions
GROUP BY ALL
"""

COUNTRY_TRAFFIC_SQL = """
SELECT geo_network.country AS country, sum(totals.pageviews)::BIGINT AS pageviews,
       coalesce(sum(totals.transactions), 0)::BIGINT AS transactions
FROM web_sessions
GROUP BY ALL
"""

SESSION_REPORT_RUN_SQL = f"""
SELECT 'session_snapshot' AS stage, count(*) AS row_count FROM ({SESSION_SNAPSHOT_SQL})
UNION ALL SELECT 'country_sessions', count(*) FROM ({COUNTRY_SESSIONS_SQL})
UNION ALL SELECT 'redacted_sessions', count(*) FROM ({REDACTED_SESSIONS_SQL})
UNION ALL SELECT 'masked_sessions', count(*) FROM ({MASKED_SESSIONS_SQL})
"""
