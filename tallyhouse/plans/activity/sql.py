"""DuckDB SQL queries that compute the activity results from the raw tables."""

from tallyhouse.plans.sql_parts import utc_timestamp_sql, empty_to_null_sql

LOAD_USER_CELLS_SQL = """
SELECT row_key, col_family, col_name, written_at AS cell_time, max(encode(field)) AS cell_value
FROM (
    SELECT *, 'user_info' AS col_family, 'Row_Key' AS col_name, row_key AS field FROM user_records
    UNION ALL SELECT *, 'user_info', 'user_info', user_name FROM user_records
    UNION ALL SELECT *, 'activity_log', 'activity', activity_type FROM user_records
    UNION ALL SELECT *, 'activity_log', 'activity_log', activity_time FROM user_records
)
WHERE row_key <> '' AND field IS NOT NULL
GROUP BY ALL
"""

UPSERT_USER_CELLS_SQL = f"""
SELECT row_key, col_family, col_name, cell_time,
       coalesce(incoming.cell_value, activity_cells.cell_value) AS cell_value
FROM activity_cells
FULL JOIN ({LOAD_USER_CELLS_SQL}) incoming USING (row_key, col_family, col_name, cell_time)
"""

TYPED_ACTIVITY_LOG_SQL = f"""
SELECT user_name, activity_type, parsed AS activity_time, user_location, device_type
FROM (SELECT *, {utc_timestamp_sql("activity_time")} AS parsed FROM {empty_to_null_sql("activity_log")}) raw
WHERE raw.activity_time IS NULL OR parsed IS NOT NULL
"""


def _latest_cells_sql(cells_relation: str) -> str:
    return f"""
    SELECT row_key, col_family, col_name, try(decode(cell_value)) AS content
    FROM {cells_relation}
    QUALIFY cell_time = max(cell_time) OVER (PARTITION BY row_key, col_family, col_name)
    """


def _latest_user_activity_sql(cells_relation: str) -> str:
    return f"""
    SELECT row_key, user_name, activity_type, {utc_timestamp_sql("time_text")} AS activity_time
    FROM (
        SELECT row_key,
            max(content) FILTER (col_family = 'user_info' AND col_name = 'user_info') AS user_name,
            max(content) FILTER (col_family = 'activity_log' AND col_name = 'activity')
                AS activity_type,
            max(content) FILTER (col_family = 'activity_log' AND col_name = 'activity_log')
                AS time_text
        FROM ({_latest_cells_sql(cells_relation)})
        GROUP BY row_key
    )"""


def _login_activity_sql(accounts_sql: str) -> str:
    return f"""
    SELECT account.user_name, account.activity_type, account.activity_time,
           line.user_name AS csv_user_name, line.activity_type AS csv_activity_type,
           line.activity_time AS csv_activity_time
    FROM ({accounts_sql}) account
    JOIN ({TYPED_ACTIVITY_LOG_SQL}) line
      ON line.user_name = account.user_name AND line.activity_type = 'login'
    ORDER BY csv_activity_time DESC NULLS LAST
    """


def _login_ranks_sql(accounts_sql: str) -> str:
    return f"""
    SELECT user_name, count(*) AS login_count, rank() OVER (ORDER BY count(*) DESC) AS login_rank
    FROM (
        SELECT user_name, activity_type, activity_time FROM ({accounts_sql})
        UNION SELECT user_name, activity_type, activity_time FROM ({TYPED_ACTIVITY_LOG_SQL})
    )
    WHERE activity_type = 'login'
    GROUP BY user_name
    ORDER BY login_count DESC, user_name NULLS LAST
    """


LATEST_USER_ACTIVITY_SQL = _latest_user_activity_sql("activity_cells")
LOGIN_ACTIVITY_SQL = _login_activity_sql(LATEST_USER_ACTIVITY_SQL)
LOGIN_RANKS_SQL = _login_ranks_sql(LATEST_USER_ACTIVITY_SQL)
LOGIN_LEADERS_SQL = f"{LOGIN_RANKS_SQL} LIMIT 2"
LOGIN_COUNTS_SQL = f"SELECT user_name, login_count FROM ({LOGIN_RANKS_SQL})"

MERGED_ACTIVITY_SQL = f"""
SELECT user_name, activity_type, activity_time,
       bool_or(source = 'cells') AS in_cells, bool_or(source = 'csv') AS in_csv
FROM (
    SELECT *, 'cells' AS source FROM ({LATEST_USER_ACTIVITY_SQL})
    UNION ALL BY NAME SELECT *, 'csv' AS source FROM ({TYPED_ACTIVITY_LOG_SQL})
)
GROUP BY ALL
"""


def _nested_cells_sql(cells_relation: str, keys: str = "row_key") -> str:
    return f"""
    WITH versions AS (
        SELECT {keys}, col_family, col_name,
               list({{'timestamp': cell_time, 'value': cell_value}} ORDER BY cell_time DESC) AS cell
        FROM {cells_relation}
        GROUP BY ALL
    ), families AS (
        SELECT {keys}, col_family,
               {{'column': list({{'name': col_name, 'cell': cell}} ORDER BY col_name)}} AS content
        FROM versions
        GROUP BY {keys}, col_family
    )
    SELECT {keys},
           any_value(content) FILTER (col_family = 'user_info') AS user_info,
           any_value(content) FILTER (col_family = 'activity_log') AS activity_log
    FROM families
    GROUP BY {keys}
    """


_PAGED_CELLS = """(
    SELECT *, if(col_family IN ('user_info', 'activity_log'), (rank() OVER newest - 1) // 3, 0)
           AS page_num
    FROM activity_cells
    WINDOW newest AS (PARTITION BY row_key, col_family, col_name ORDER BY cell_time DESC)
)"""
PAGED_NESTED_CELLS_SQL = _nested_cells_sql(_PAGED_CELLS, "row_key, page_num")
NESTED_CELLS_SQL = _nested_cells_sql("activity_cells")
RECENT_NESTED_CELLS_SQL = _nested_cells_sql("""(
    SELECT * FROM activity_cells
    QUALIFY rank() OVER (PARTITION BY row_key, col_family, col_name ORDER BY cell_time DESC) <= 3
)""")

CELL_COLUMN_PROFILE_SQL = """
SELECT col_family, col_name, count(DISTINCT row_key) AS key_count, count(*) AS version_count,
       max(versions) AS max_versions, count(*) - count(try(decode(cell_value))) AS unreadable_count
FROM (
    SELECT *, count(*) OVER (PARTITION BY row_key, col_family, col_name) AS versions
    FROM activity_cells
)
GROUP BY ALL
"""

CELLS_BY_POSITION_SQL = f"""
WITH placed AS (
    SELECT *, col_family || ' ' ||
           (row_number() OVER (PARTITION BY row_key, col_family ORDER BY col_name) - 1) AS place
    FROM ({_latest_cells_sql("activity_cells")})
)
SELECT row_key,
       max(content) FILTER (place = 'user_info 1') AS user_name,
       max(content) FILTER (place = 'activity_log 0') AS activity_type,
       max(content) FILTER (place = 'activity_log 1') AS activity_time_text,
       count(*) FILTER ((place, col_name) IN (
           ('user_info 1', 'user_info'),
           ('activity_log 0', 'activity'),
           ('activity_log 1', 'activity_log')
       )) = 3 AS aligned
FROM placed
GROUP BY row_key
"""

_UPSERTED_USER_ACTIVITY = _latest_user_activity_sql(f"({UPSERT_USER_CELLS_SQL})")

ACTIVITY_REPORT_RUN_SQL = f"""
SELECT 'upsert_user_cells' AS stage, count(*) AS row_count FROM ({UPSERT_USER_CELLS_SQL})
UNION ALL SELECT 'ingest_activity_log', count(*) FROM ({TYPED_ACTIVITY_LOG_SQL})
UNION ALL SELECT 'latest_user_activity', count(*) FROM ({_UPSERTED_USER_ACTIVITY})
UNION ALL SELECT 'login_activity', count(*) FROM ({_login_activity_sql(_UPSERTED_USER_ACTIVITY)})
UNION ALL SELECT 'login_leaders', count(*) FROM ({_login_ranks_sql(_UPSERTED_USER_ACTIVITY)} LIMIT 2)
"""
