"""Schemas of the raw export and of the five modelled tables.

The raw export is nested: a parameter bag is an array of key/value records whose value carries
four typed slots. The modelled tables are flat except for the base table, which keeps the
export's nesting and only adds a key and typed dates.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*names: str) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


PARAM_VALUE = StructType(
    [
        StructField("string_value", StringType()),
        StructField("int_value", LongType()),
        StructField("float_value", DoubleType()),
        StructField("double_value", DoubleType()),
    ]
)
PARAM_BAG = ArrayType(StructType([StructField("key", StringType()), StructField("value", PARAM_VALUE)]))
PRIVACY = _s("analytics_storage", "ads_storage", "users_transient_token")
USER_LTV = StructType([StructField("revenue", DoubleType()), StructField("currency", StringType())])
DEVICE = StructType(
    [
        StructField("category", StringType()),
        StructField("operating_system", StringType()),
        StructField("web_info", _s("browser")),
    ]
)
GEO = _s("continent", "sub_continent", "country", "region", "metro", "city")
APP_INFO = _s("id", "version")
TRAFFIC = _s("name", "medium", "source")
EVENT_DIMENSIONS = _s("hostname")
ECOMMERCE = StructType(
    [StructField("transaction_id", StringType()), StructField("purchase_revenue", DoubleType())]
)
ITEMS = ArrayType(StructType([StructField("item_id", StringType()), StructField("quantity", LongType())]))

# The 23 exported columns, in export order. The shard name is added by the scan.
EXPORT_FIELDS: list[tuple[str, DataType]] = [
    ("event_date", StringType()),
    ("event_timestamp", LongType()),
    ("event_name", StringType()),
    ("event_params", PARAM_BAG),
    ("event_previous_timestamp", LongType()),
    ("event_value_in_usd", DoubleType()),
    ("event_bundle_sequence_id", LongType()),
    ("event_server_timestamp_offset", LongType()),
    ("user_pseudo_id", StringType()),
    ("user_id", StringType()),
    ("privacy_info", PRIVACY),
    ("user_properties", PARAM_BAG),
    ("user_first_touch_timestamp", LongType()),
    ("user_ltv", USER_LTV),
    ("device", DEVICE),
    ("geo", GEO),
    ("app_info", APP_INFO),
    ("traffic_source", TRAFFIC),
    ("stream_id", StringType()),
    ("platform", StringType()),
    ("event_dimensions", EVENT_DIMENSIONS),
    ("ecommerce", ECOMMERCE),
    ("items", ITEMS),
]
SUFFIX = "_table_suffix"
RAW_EXPORT = StructType([StructField(n, t) for n, t in EXPORT_FIELDS] + [StructField(SUFFIX, StringType())])
EXPORT_COLUMNS = [n for n, _ in EXPORT_FIELDS] + [SUFFIX]

# Base table: key first, then the export columns with typed dates and the client renamed.
_BASE_RETYPE = {"event_date": DateType(), "event_timestamp": TimestampType()}
_BASE_RENAME = {"user_pseudo_id": "client_id"}
BASE_EVENTS = StructType(
    [StructField("event_id", StringType())]
    + [StructField(_BASE_RENAME.get(n, n), _BASE_RETYPE.get(n, t)) for n, t in EXPORT_FIELDS]
)

_DIMS = ["continent", "country", "device_type", "browser", "operating_system"]
_TRAFFIC3 = ["traffic_source", "traffic_campaign", "traffic_medium"]


def _flat(spec: list[str]) -> StructType:
    types = {"event_date": DateType(), "session_date": DateType(), "event_timestamp": TimestampType(),
             "session_initiated": TimestampType()}
    return StructType([StructField(c, types.get(c, StringType())) for c in spec])


EVENT_PARAMS = _flat(
    ["param_id", "event_id", "event_date", "event_timestamp", "client_id", "user_id", "event_name"]
    + _DIMS + _TRAFFIC3 + ["param_key", "param_value"]
)
EVENTS_WIDE = _flat(
    ["event_id", "event_date", "event_timestamp", "client_id", "user_id", "event_name"]
    + _DIMS
    + ["page_location", "page_referrer", "session_id", "link_click_target",
       "traffic_source", "traffic_medium", "traffic_campaign", "traffic_referrer"]
)
EVENTS_MART = _flat(
    ["event_id", "event_date", "event_timestamp", "client_id", "session_id", "user_id", "event_name",
     "page_path", "query_params", "fragment", "link_click_target"]
)
SESSIONS_MART = _flat(
    ["session_id", "client_id"] + _DIMS
    + ["session_date", "session_initiated", "landing_page", "exit_page",
       "traffic_source", "traffic_campaign", "traffic_medium", "traffic_referrer"]
)

# The 14 columns that identify one version of an event in the wide table.
WIDE_GROUP = ["event_id", "event_date", "event_timestamp", "client_id", "user_id", "event_name"] + _DIMS + [
    "traffic_source", "traffic_campaign", "traffic_medium"]
