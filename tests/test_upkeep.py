"""Erasure, backfill, drift and change lists over small tables of invented events."""

import datetime as dt
import glob

from export_rows import raw_df
from test_refresh import _day_rows
from tidemark.plans import refresh as R
from tidemark.quality.suite import OPTIONAL_COLUMNS
from tidemark.sinks import publish as P
from tidemark.sinks import tables as T


def _built(spark, rows, root, **kwargs):
    layout = R.Layout(root)
    R.build_all(spark, raw_df(spark, rows), layout, **kwargs)
    return layout


def _consent(rows, value):
    return [dict(r, privacy_info={"analytics_storage": value, "ads_storage": None, "users_transient_token": None}) for r in rows]


def test_optional_columns_are_stored_only_if_asked_for(spark, scratch):
    rules = spark.createDataFrame([(1, 1, "source", "exact", "x", "search")], "rule_id long, priority int, match_field string, match_type string, pattern string, channel string")
    rows = _day_rows(5, "20240305")
    layout = _built(spark, rows, f"{scratch}/with", channel_rules=rules)
    R.refresh_incremental(spark, raw_df(spark, rows + _day_rows(6, "20240306")), layout, dt.date(2024, 3, 6), channel_rules=rules)
    columns = lambda where: {c for t in T.TABLES for c in spark.read.parquet(where.path(t)).columns}
    assert set(OPTIONAL_COLUMNS) <= columns(layout)
    assert spark.read.parquet(layout.path(T.SESSIONS)).where("acquisition_channel is not null").count() == 2
    assert not set(OPTIONAL_COLUMNS) & columns(_built(spark, rows, f"{scratch}/without"))


def test_every_published_column_is_described(spark, scratch):
    P.publish_layers(spark, raw_df(spark, _day_rows(5, "20240305")), f"{scratch}/pub", env="described")
    rows = P.data_dictionary(spark, [P.database_name(layer, "described") for layer in ("base", "intm", "marts")]).collect()
    assert {(r.object_name, r.column_name) for r in rows} == {(t, c) for t, (schema, _) in T.TABLES.items() for c in schema.names}
    assert all((r.object_description or "").strip() and (r.column_description or "").strip() for r in rows)
    assert "array<struct<key:string" in next(r.data_type for r in rows if r.column_name == "event_params")
