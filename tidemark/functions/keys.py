"""Event and parameter keys, and the text form of parameter values.

Each helper is written once as Spark SQL text so that the same expression serves a DataFrame
``select`` and a stored view definition. All of them run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands in for a NULL part of a hashed key, so that NULL and '' hash differently.
NULL_SENTINEL = "_dbt_utils_surrogate_key_null_"


def value_text_sql(value: str) -> str:
    """First non-NULL of the four typed slots of a parameter value, as text.

    Doubles print as Java does: shortest round trip with a fractional digit, and exponent form
    at or above 1e7 or below 1e-3.
    """
    return (
        f"coalesce({value}.string_value, cast({value}.int_value as string), "
        f"cast({value}.float_value as string), cast({value}.double_value as string))"
    )


def bag_text_sql(bag: str) -> str:
    """``key::value`` items of a parameter bag in stored order, joined by ``'; '``.

    Entries whose key or value is NULL drop out (``concat`` is NULL then and ``array_join``
    skips NULLs); an empty or NULL bag gives ''.
    """
    return (
        f"coalesce(array_join(transform({bag}, p -> concat(p.key, '::', {value_text_sql('p.value')})),"
        f" '; '), '')"
    )


def surrogate_key_sql(*parts: str) -> str:
    """Lower-case hex MD5 of the parts as text joined by '-', NULL parts replaced by a sentinel."""
    cols = ", ".join(f"coalesce(cast({p} as string), '{NULL_SENTINEL}')" for p in parts)
    return f"md5(concat_ws('-', {cols}))"


def event_key_sql(ts: str = "event_timestamp", name: str = "event_name",
                  client: str = "user_pseudo_id", bag: str = "event_params") -> str:
    """Key of a raw export row: raw microseconds, event name, client and bag text."""
    return surrogate_key_sql(ts, name, client, bag_text_sql(bag))


def event_key(ts: str = "event_timestamp", name: str = "event_name",
              client: str = "user_pseudo_id", bag: str = "event_params") -> Column:
    return F.expr(event_key_sql(ts, name, client, bag))


def surrogate_key(*parts: str) -> Column:
    return F.expr(surrogate_key_sql(*parts))


def param_value(value: Column) -> Column:
    """Column form of :func:`value_text_sql` for an exploded value struct."""
    return F.coalesce(
        value["string_value"],
        value["int_value"].cast("string"),
        value["float_value"].cast("string"),
        value["double_value"].cast("string"),
    )


def bag_lookup(bag: str, key: str) -> Column:
    """Smallest value text among a bag's entries with exactly this key; NULL if none."""
    entries = F.filter(bag, lambda p: p["key"] == F.lit(key))
    return F.array_min(F.transform(entries, lambda p: param_value(p["value"])))


# The raw event key written for DuckDB over the export table, used to cross-check queries that
# return event keys. It computes exactly what :func:`event_key_sql` computes.
EVENT_KEY_SQL_DUCKDB = (
    "md5(concat_ws('-', coalesce(CAST(event_timestamp AS VARCHAR), '{s}'), coalesce(event_name, '{s}'), "
    "coalesce(user_pseudo_id, '{s}'), coalesce(array_to_string(list_transform(event_params, "
    "lambda p: p.key || '::' || coalesce(p.value.string_value, CAST(p.value.int_value AS VARCHAR), "
    "CAST(p.value.float_value AS VARCHAR), CAST(p.value.double_value AS VARCHAR))), '; '), '')))"
).format(s=NULL_SENTINEL)
# Base table date of a raw row, for DuckDB.
EVENT_DATE_SQL_DUCKDB = "CAST(try_strptime(event_date, '%Y%m%d') AS DATE)"
