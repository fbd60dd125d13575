"""Builders for small raw export rows. Every row made here is invented for the tests."""

from __future__ import annotations

import datetime as dt

from tidemark import schema as S

DAY_US = 86_400_000_000
# Midnight of 2024-03-10 in the reporting zone (UTC-5), as epoch microseconds.
MAR10_LOCAL_US = int((dt.datetime(2024, 3, 10, 5, tzinfo=dt.timezone.utc)
                      - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds()) * 1_000_000


def val(s=None, i=None, f=None, d=None):
    return {"string_value": s, "int_value": i, "float_value": f, "double_value": d}


def p(key, s=None, i=None, f=None, d=None):
    return {"key": key, "value": val(s, i, f, d)}


def row(ts, name="page_view", client="111.1700000000", params=(), suffix="20240310", **extra):
    r = {n: None for n in S.EXPORT_COLUMNS}
    r.update(event_timestamp=ts, event_name=name, user_pseudo_id=client,
             event_params=list(params) if params is not None else None,
             event_date=suffix[-8:], _table_suffix=suffix, user_properties=[], items=[], platform="WEB")
    r.update(extra)
    return r


def raw_df(spark, rows):
    return spark.createDataFrame(rows, S.RAW_EXPORT)
