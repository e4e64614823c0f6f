"""DuckDB SQL equivalents of the flight queries, run against the raw tables."""

from collections.abc import Sequence
from itertools import combinations

from tallyhouse.plans.sql_parts import empty_to_null_sql
from tallyhouse.sources.datasets import ARRIVAL_FIELDS, DEPARTURE_FIELDS


def _parse_field_sql(field: str) -> str | None:
    """Build SQL to parse a date, minutes or time field, or return None for any other field.

    The expression evaluates to null for invalid values.
    """
    if field == "flight_date":
        return r"""CASE WHEN regexp_full_match(flight_date, '\d\d?/\d\d?/\d{4}')
            AND flight_date NOT LIKE '%0000' THEN try_strptime(flight_date, '%m/%d/%Y')::DATE END"""
    if field.endswith(("_mins", "_elapsed")):
        return (
            rf"try_cast(regexp_extract({field}, '^(-?\d{{1,18}})(\.0)?$', 1) AS BIGINT)"
        )
    if field.endswith(("_arrival", "_departure", "_time")):
        return rf"""CASE WHEN {field} IN ('24:00', '24:00:00') THEN '00:00:00'
            WHEN regexp_full_match({field}, '\d\d?:\d\d')
            THEN strftime(try_strptime({field}, '%H:%M'), '%H:%M:%S') END"""
    return None


def _validated_rows_sql(table: str, fields: Sequence[str]) -> str:
    """Build a query that adds a list of validation errors to each raw row."""
    error_exprs = ", ".join(
        f"CASE WHEN {field} IS NOT NULL AND ({_parse_field_sql(field)}) IS NULL THEN ['{field}', {field}] END"
        for field in fields
        if _parse_field_sql(field)
    )
    return f"""
    SELECT * REPLACE (coalesce(airport, '') AS airport, coalesce(file_name, '') AS file_name),
           list_filter([{error_exprs}], lambda fault: fault IS NOT NULL) AS faults
    FROM {empty_to_null_sql(table)}
    """


def typed_rows_sql(table: str, fields: Sequence[str]) -> str:
    """Build a query that selects the valid rows of a raw flight table and casts their fields."""
    select_list = ", ".join(
        f"{_parse_field_sql(field) or field} AS {field}" for field in fields
    )
    return f"SELECT airport, {select_list} FROM ({_validated_rows_sql(table, fields)}) WHERE len(faults) = 0"


TYPED_ARRIVALS_SQL = typed_rows_sql("flight_arrivals", ARRIVAL_FIELDS)
TYPED_DEPARTURES_SQL = typed_rows_sql("flight_departures", DEPARTURE_FIELDS)

ALL_LINES_SQL = f"""
SELECT 'arrival' AS direction, * FROM ({_validated_rows_sql("flight_arrivals", ARRIVAL_FIELDS)})
UNION ALL BY NAME
SELECT 'departure' AS direction, * FROM ({_validated_rows_sql("flight_departures", DEPARTURE_FIELDS)})
"""

FLIGHT_REJECTS_SQL = f"""
SELECT direction, airport, file_name, carrier_code, flight_no,
       faults[1][1] AS bad_column, faults[1][2] AS bad_value, len(faults) AS bad_count
FROM ({ALL_LINES_SQL})
WHERE len(faults) > 0
"""

FLIGHT_FILE_COUNTS_SQL = f"""
SELECT direction, airport, file_name, count(*) AS row_count
FROM ({ALL_LINES_SQL})
GROUP BY direction, airport, ROLLUP (file_name)
"""

FLIGHT_LOAD_REPORT_SQL = f"""
SELECT direction, airport, count(*) AS rows_read,
       count(*) FILTER (len(faults) = 0) AS rows_stored,
       count(*) FILTER (len(faults) > 0) AS rows_rejected
FROM ({ALL_LINES_SQL})
GROUP BY ALL
"""

FLIGHT_MOVEMENTS_SQL = f"""
SELECT 'arrival' AS direction, * FROM ({TYPED_ARRIVALS_SQL})
UNION ALL BY NAME SELECT 'departure' AS direction, * FROM ({TYPED_DEPARTURES_SQL})
"""

ROUTE_DELAYS_SQL = f"""
SELECT d.carrier_code, d.flight_date, a.origin, d.destination, d.flight_no,
       d.delay_mins AS delay_mins_departure, d.taxi_out_mins, d.delay_carrier_mins,
       d.delay_weather_mins, d.delay_national_aviation_mins, d.delay_security_mins,
       d.delay_late_aircraft_mins, a.delay_mins AS delay_mins_arrival
FROM ({TYPED_DEPARTURES_SQL}) d
LEFT JOIN ({TYPED_ARRIVALS_SQL}) a
  ON a.origin = d.airport AND a.airport = d.destination
 AND a.flight_no = d.flight_no AND a.flight_date = d.flight_date
WHERE d.airport = 'ATL' AND d.destination = 'LAX'
"""

NETWORK_ROUTE_DELAYS_SQL = f"""
SELECT d.airport AS origin, d.destination, d.carrier_code, d.flight_date, d.flight_no,
       d.scheduled_elapsed, d.taxi_out_mins, d.delay_mins AS delay_mins_departure,
       a.airport IS NOT NULL AS matched, a.delay_mins AS delay_mins_arrival
FROM (SELECT DISTINCT * FROM ({TYPED_DEPARTURES_SQL})) d
LEFT JOIN (SELECT DISTINCT * FROM ({TYPED_ARRIVALS_SQL})) a
  ON a.origin = d.airport AND a.airport = d.destination AND a.carrier_code = d.carrier_code
 AND a.flight_no = d.flight_no AND a.flight_date = d.flight_date
"""

ROUTE_DELAY_SUMMARY_SQL = f"""
SELECT origin, destination, carrier_code, date_trunc('month', flight_date)::DATE AS month_start,
       count(*) AS flight_count, count(*) FILTER (matched) AS matched_count,
       avg(delay_mins_departure) AS mean_departure_delay,
       avg(delay_mins_arrival) AS mean_arrival_delay
FROM ({NETWORK_ROUTE_DELAYS_SQL})
WHERE destination IS NOT NULL AND flight_date IS NOT NULL
GROUP BY ALL
"""

WORST_ROUTES_SQL = f"""
SELECT origin, destination, count(*) AS flight_count,
       sum(delay_mins_arrival) / count(*) AS mean_arrival_delay,
       rank() OVER (PARTITION BY origin ORDER BY mean_arrival_delay DESC) AS route_rank
FROM ({NETWORK_ROUTE_DELAYS_SQL})
WHERE delay_mins_arrival IS NOT NULL
GROUP BY origin, destination
QUALIFY route_rank <= 5
"""

DELAY_CAUSE_SHARES_SQL = f"""
WITH minutes AS (
    SELECT airport,
           unnest(['carrier', 'weather', 'national_aviation', 'security', 'late_aircraft']) AS kind,
           unnest([delay_carrier_mins, delay_weather_mins, delay_national_aviation_mins,
                   delay_security_mins, delay_late_aircraft_mins]) AS amount
    FROM (SELECT DISTINCT * FROM ({TYPED_DEPARTURES_SQL}))
), sums AS (
    SELECT airport, coalesce(kind, 'total') AS cause,
           coalesce(sum(amount), 0)::BIGINT AS delay_minutes
    FROM minutes
    GROUP BY airport, ROLLUP (kind)
)
SELECT sums.*, 100 * sums.delay_minutes::DOUBLE / nullif(whole.delay_minutes, 0) AS share_pct
FROM sums JOIN sums whole ON whole.airport = sums.airport AND whole.cause = 'total'
"""

DELAY_BY_DEPARTURE_HOUR_SQL = f"""
SELECT airport, hour(scheduled_departure::TIME) AS scheduled_hour, count(*) AS flight_count,
       avg(delay_mins) AS mean_departure_delay
FROM (SELECT DISTINCT * FROM ({TYPED_DEPARTURES_SQL}))
GROUP BY ALL
"""

_DELAY_VARIABLES = (
    "delay_mins_departure",
    "taxi_out_mins",
    "scheduled_elapsed",
    "delay_mins_arrival",
)
_DELAY_PAIRS = " UNION ALL ".join(
    f"SELECT origin, '{x}' AS var1, '{y}' AS var2, {x} AS x, {y} AS y FROM network"
    for x, y in combinations(_DELAY_VARIABLES, 2)
)

DELAY_CORRELATIONS_SQL = f"""
WITH network AS ({NETWORK_ROUTE_DELAYS_SQL})
SELECT origin, var1, var2, regr_count(x, y)::BIGINT AS pair_count,
       CASE WHEN count(DISTINCT x) FILTER (y IS NOT NULL) > 1
             AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1
       THEN round(corr(x, y), 4) ELSE 0 END AS corr
FROM ({_DELAY_PAIRS})
GROUP BY origin, var1, var2
"""

ROUTE_MATCH_AUDIT_SQL = f"""
WITH per_departure AS (
    SELECT d.line, d.airport AS origin, d.destination, count(a.airport) AS found,
           bool_or(a.carrier_code <> d.carrier_code) AS other_carrier
    FROM (SELECT *, row_number() OVER () AS line FROM ({TYPED_DEPARTURES_SQL})) d
    LEFT JOIN ({TYPED_ARRIVALS_SQL}) a
      ON a.origin = d.airport AND a.airport = d.destination
     AND a.flight_no = d.flight_no AND a.flight_date = d.flight_date
    WHERE d.destination IS NOT NULL
    GROUP BY ALL
)
SELECT origin, destination, count(*) AS departure_count,
       count(*) FILTER (found = 0) AS unmatched_count,
       count(*) FILTER (found > 1) AS ambiguous_count,
       count(*) FILTER (other_carrier) AS other_carrier_count,
       sum(greatest(found, 1))::BIGINT AS joined_rows
FROM per_departure
GROUP BY ALL
"""

DELAY_REPORT_RUN_SQL = f"""
SELECT 'network_route_delays' AS stage, count(*) AS row_count FROM ({NETWORK_ROUTE_DELAYS_SQL})
UNION ALL SELECT 'route_delay_summary', count(*) FROM ({ROUTE_DELAY_SUMMARY_SQL})
UNION ALL SELECT 'worst_routes', count(*) FROM ({WORST_ROUTES_SQL})
UNION ALL SELECT 'delay_correlations', count(*) FROM ({DELAY_CORRELATIONS_SQL})
UNION ALL SELECT 'delay_cause_shares', count(*) FROM ({DELAY_CAUSE_SHARES_SQL})
UNION ALL SELECT 'delay_by_departure_hour', count(*) FROM ({DELAY_BY_DEPARTURE_HOUR_SQL})
UNION ALL SELECT 'arrival_delay_metrics', 1
"""
