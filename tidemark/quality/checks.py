"""Data-quality checks. Each returns violations, so an empty result is a pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import EVENT_DATE_SQL_DUCKDB, EVENT_KEY_SQL_DUCKDB
from tidemark.plans.models import PARAMS_CTE_DUCKDB, WIDE_CTE_DUCKDB

ACCEPTED_DEVICE_TYPES = ("desktop", "mobile", "tablet")
FLAG_KEYS = ("outbound", "session_engaged")


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NULL rows per column, all columns counted in one pass; one row per column, zeros included."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    return agg.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, null_rows)")


def check_unique(df: DataFrame, col: str, count_col: str = "n_rows") -> DataFrame:
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str], count_col: str = "n_rows") -> DataFrame:
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values)).groupBy(col)
            .agg(F.count(F.lit(1)).alias(count_col)))


def is_boolean_text(col) -> F.Column:
    """True when the value's text, lower-cased, is exactly 'true' or 'false'; NULL passes."""
    return F.col(col).isNull() | F.lower(F.col(col).cast("string")).isin("true", "false")


def check_is_boolean(df: DataFrame, col: str) -> DataFrame:
    return df.where(~is_boolean_text(col))


def check_flag_params(params: DataFrame, keys: Sequence[str] = FLAG_KEYS) -> DataFrame:
    bad = params.where(F.col("param_key").isin(*keys) & ~is_boolean_text("param_value"))
    return bad.groupBy("param_key", "param_value").agg(F.count(F.lit(1)).alias("n_rows"))


def check_array_not_empty(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull() | (F.size(col) == 0))


# --- checks of the base table written as DuckDB SQL over the raw export, to cross-check them ------

BASE_KEY_REPEATS_SQL = f"""
SELECT {EVENT_KEY_SQL_DUCKDB} AS event_id, count(*) AS n_rows FROM export_events GROUP BY 1 HAVING count(*) > 1
"""

EMPTY_PARAM_BAGS_SQL = f"""
SELECT {EVENT_KEY_SQL_DUCKDB} AS event_id, {EVENT_DATE_SQL_DUCKDB} AS event_date, event_params IS NULL AS params_null
FROM export_events WHERE event_params IS NULL OR len(event_params) = 0
"""

DEVICE_TYPE_OUTLIERS_SQL = """
SELECT device.category AS device_type, sum(greatest(coalesce(len(event_params), 0), 1)) AS n_rows
FROM export_events
WHERE device.category IS NOT NULL AND device.category NOT IN ('desktop', 'mobile', 'tablet')
GROUP BY 1
"""

FLAG_PARAM_OUTLIERS_SQL = f"""
WITH {PARAMS_CTE_DUCKDB},
v AS (SELECT p.key AS param_key,
             coalesce(p.value.string_value, CAST(p.value.int_value AS VARCHAR), CAST(p.value.float_value AS VARCHAR),
                      CAST(p.value.double_value AS VARCHAR)) AS param_value
      FROM params WHERE p.key IN ('outbound', 'session_engaged'))
SELECT param_key, param_value, count(*) AS n_rows FROM v
WHERE param_value IS NOT NULL AND lower(param_value) NOT IN ('true', 'false')
GROUP BY 1, 2
"""

WIDE_NULL_COUNTS_SQL = f"""
WITH {WIDE_CTE_DUCKDB}
SELECT 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NULL) AS null_rows FROM w
UNION ALL SELECT 'event_date', count(*) FILTER (WHERE event_date IS NULL) FROM w
UNION ALL SELECT 'event_timestamp', count(*) FILTER (WHERE event_timestamp IS NULL) FROM w
UNION ALL SELECT 'client_id', count(*) FILTER (WHERE client_id IS NULL) FROM w
UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM w
UNION ALL SELECT 'event_name', count(*) FILTER (WHERE event_name IS NULL) FROM w
UNION ALL SELECT 'session_id', count(*) FILTER (WHERE session_id IS NULL) FROM w
"""
