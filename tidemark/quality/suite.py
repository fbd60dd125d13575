"""The declared check suite over the five tables, as one report.

Row checks of a table (NULL counts, boolean text, accepted values) run in a single aggregate
pass per table; uniqueness runs one grouped count per key. It compares two hashes of each value, 96 bits
together, which are shuffled instead of the longer keys. Checks never stop a run: a failure is reported
with status 'warn', and a check on a column the table lacks is reported as 'error'.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.quality.checks import ACCEPTED_DEVICE_TYPES, is_boolean_text
from tidemark.operators.channels import UNMATCHED

# Columns that tables have only if they were built with them.
OPTIONAL_COLUMNS = ("is_logged_in", "sharing_source", "acquisition_channel")
CHANNELS = ("direct", "email", "government", "other-referral", "search", "social", UNMATCHED)
_EVENT_NOT_NULL = ["event_id", "event_date", "event_timestamp", "client_id", "user_id", "event_name", "session_id"]


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    name: str
    values: tuple[str, ...] = ()


def declared_suite(names: Mapping[str, str]) -> list[Check]:
    """The declared checks; ``names`` maps base, params, wide, mart, sessions to table names."""
    b, p, w, m, s = (names[k] for k in ("base", "params", "wide", "mart", "sessions"))
    out = [Check(b, c, "not_null") for c in
           ["event_id", "event_date", "event_timestamp", "event_name", "is_logged_in", "user_id", "client_id"]]
    out += [Check(p, c, "not_null") for c in
            ["param_id", "event_id", "event_date", "event_timestamp", "client_id", "user_id", "event_name", "param_key"]]
    out += [Check(w, c, "not_null") for c in _EVENT_NOT_NULL]
    out += [Check(m, c, "not_null") for c in _EVENT_NOT_NULL + ["page_path"]]
    out += [Check(s, c, "not_null") for c in
            ["session_id", "client_id", "session_date", "session_initiated", "landing_page", "exit_page"]]
    out += [Check(b, "event_id", "unique"), Check(w, "event_id", "unique"), Check(m, "event_id", "unique"),
            Check(p, "param_id", "unique"), Check(w, "session_id", "unique"), Check(s, "session_id", "unique")]
    out += [Check(t, "device_type", "accepted_values", ACCEPTED_DEVICE_TYPES) for t in (p, w, s)]
    out += [Check(s, "acquisition_channel", "accepted_values", CHANNELS), Check(b, "is_logged_in", "is_boolean")]
    return out


REPORT_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("column_name", StringType()),
    StructField("check_name", StringType()), StructField("failures", LongType()),
    StructField("status", StringType()),
])


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """One row per value that occurs more than once, NULL left out: two hashes of it and its count."""
    hashes = F.xxhash64(column).alias("hash"), F.hash(column).alias("check")
    return df.where(F.col(column).isNotNull()).groupBy(*hashes).count().where(F.col("count") > 1)


def run_checks(spark: SparkSession, tables: Mapping[str, DataFrame], suite: list[Check],
               severity: str = "warn") -> DataFrame:
    """Run the suite; one report row per check with its failure count and status.

    A check on a table or column that is not there has the status ``error`` and no count.
    """
    rows = [(c.table, c.column, c.name, None, "error") for c in suite if c.table not in tables]
    for table, df in tables.items():
        checks = [c for c in suite if c.table == table]
        present = [c for c in checks if c.column in df.columns]
        row_aggs = []
        for i, c in enumerate(present):
            col = F.col(c.column)
            if c.name == "not_null":
                row_aggs.append(F.count_if(col.isNull()).alias(f"c{i}"))
            elif c.name == "is_boolean":
                row_aggs.append(F.count_if(~is_boolean_text(c.column)).alias(f"c{i}"))
            elif c.name == "accepted_values":
                row_aggs.append(F.count_distinct(F.when(~col.isin(*c.values), col)).alias(f"c{i}"))
        counts = df.agg(*row_aggs).first().asDict() if row_aggs else {}
        for i, c in enumerate(present):
            if c.name == "unique":
                failures = repeated_values(df, c.column).count()
            else:
                failures = counts[f"c{i}"]
            rows.append((table, c.column, c.name, int(failures), "pass" if failures == 0 else severity))
        rows += [(table, c.column, c.name, None, "error") for c in checks if c not in present]
    return spark.createDataFrame(rows, REPORT_SCHEMA)
