import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from export_rows import DAY_US, MAR10_LOCAL_US, p, raw_df, row
from tidemark import schema as S
from tidemark.functions.dates import refresh_cutoff
from tidemark.plans import models as M
from tidemark.plans import refresh as R
from tidemark.sinks import tables as T
from tidemark.sources.export import prefer_daily, select_shards


def _day_rows(day_index, suffix, client="111.1700000000", extra=0):
    t = MAR10_LOCAL_US + (day_index - 10) * DAY_US + 3_600_000_000
    sid = 1000 + day_index
    out = [row(t + k * 1_000_000, "page_view", client,
               [p("ga_session_id", i=sid), p("page_location", s=f"https://s.example/d{day_index}/{k}")],
               suffix=suffix) for k in range(2 + extra)]
    return out


def _first_delivery():
    rows = []
    for d in range(5, 10):
        rows += _day_rows(d, f"202403{d:02d}")
    return rows + _day_rows(10, "intraday_20240310")


def _second_delivery():
    return _first_delivery() + _day_rows(10, "20240310", extra=1) + _day_rows(11, "intraday_20240311")


def _files(path, day_col, day):
    return sorted(glob.glob(f"{path}/{day_col}={day}/*.parquet"))


def test_refresh_cutoff_is_the_earlier_of_high_water_and_look_back():
    assert refresh_cutoff(None, dt.date(2024, 3, 30)) == dt.date(2024, 3, 28)
    assert refresh_cutoff(dt.date(2024, 3, 20), dt.date(2024, 3, 30)) == dt.date(2024, 3, 20)
    assert refresh_cutoff(dt.date(2024, 3, 30), dt.date(2024, 3, 30), 3) == dt.date(2024, 3, 27)


def test_days_are_written_where_their_rows_are(spark, scratch):
    setting = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    rows = spark.range(0, 60, 1, 3).select("id", F.spark_partition_id().alias("task"), F.expr("date_add(date'2024-03-01', int(id % 2))").alias("day"))
    T.full_refresh(rows, f"{scratch}/table", "day")
    files = spark.read.parquet(f"{scratch}/table").groupBy(F.input_file_name()).agg(F.count_distinct("task").alias("tasks"), F.count("*").alias("rows")).collect()
    assert [(f.tasks, f.rows) for f in files] == [(1, 10)] * 6
    T.full_refresh(rows, f"{scratch}/gathered", "day", gather=True)
    assert len(glob.glob(f"{scratch}/gathered/day=*/*.parquet")) == 2
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == setting


def test_incremental_refresh_equals_a_rebuild_and_leaves_old_days_alone(spark, scratch):
    layout = R.Layout(f"{scratch}/tables")
    R.build_all(spark, raw_df(spark, _first_delivery()), layout)
    old_files = _files(layout.path(T.BASE), "event_date", "2024-03-05")
    old_mtime = [os.path.getmtime(f) for f in old_files]

    result = R.refresh_incremental(spark, raw_df(spark, _second_delivery()), layout, dt.date(2024, 3, 11))
    assert result.cutoffs[T.BASE] == dt.date(2024, 3, 9)
    assert result.rewritten[T.BASE] == [dt.date(2024, 3, d) for d in (9, 10, 11)]
    assert _files(layout.path(T.BASE), "event_date", "2024-03-05") == old_files
    assert [os.path.getmtime(f) for f in old_files] == old_mtime

    rebuilt = R.Layout(f"{scratch}/rebuilt")
    R.build_all(spark, raw_df(spark, _second_delivery()), rebuilt)
    for name, (schema, _) in T.TABLES.items():
        a = T.read_stored(spark, layout.path(name), schema)
        b = T.read_stored(spark, rebuilt.path(name), schema)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name


def test_partition_overwrite_replaces_only_the_batch_days(spark, scratch):
    path = f"{scratch}/t"
    df = spark.createDataFrame([(dt.date(2024, 3, d), d * 10 + k) for d in (1, 2, 3) for k in range(3)],
                               "event_date date, v long")
    T.full_refresh(df, path, "event_date")
    T.overwrite_partitions(spark, spark.createDataFrame([(dt.date(2024, 3, 2), 99)], "event_date date, v long"),
                           path, "event_date")
    got = sorted((r.event_date.day, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(1, 10), (1, 11), (1, 12), (2, 99), (3, 30), (3, 31), (3, 32)]


def test_schema_guard_refuses_a_changed_batch(spark, scratch):
    path = f"{scratch}/t"
    T.full_refresh(spark.createDataFrame([(dt.date(2024, 3, 1), 1)], "event_date date, v long"), path,
                   "event_date")
    with pytest.raises(T.SchemaMismatch):
        T.overwrite_partitions(spark, spark.createDataFrame([(dt.date(2024, 3, 1), 1, "x")],
                                                            "event_date date, v long, w string"), path, "event_date")
    diff = T.schema_diff(S.RAW_EXPORT, spark.createDataFrame([], "event_date int, extra string").schema)
    kinds = {(c, k) for c, k, _, _ in diff}
    assert ("event_date", "retyped") in kinds and ("extra", "added") in kinds and ("items", "dropped") in kinds


def test_shard_selection_and_daily_preference(spark):
    rows = (_day_rows(8, "20240308") + _day_rows(9, "20240309") + _day_rows(9, "intraday_20240309")
            + _day_rows(10, "intraday_20240310") + _day_rows(5, "junk"))
    raw = raw_df(spark, rows)
    picked = {r[0] for r in select_shards(raw, dt.date(2024, 3, 9)).select(S.SUFFIX).distinct().collect()}
    assert picked == {"20240309", "intraday_20240309", "intraday_20240310"}
    kept = {r[0] for r in prefer_daily(raw).select(S.SUFFIX).distinct().collect()}
    assert kept == {"20240308", "20240309", "intraday_20240310"}
    assert prefer_daily(raw).count() == raw.where(~F.col(S.SUFFIX).isin("intraday_20240309", "junk")).count()


def test_a_session_that_moves_to_another_day_is_stored_once(spark, scratch):
    layout = R.Layout(f"{scratch}/tables")
    late = _day_rows(10, "20240310", client="9.9")
    first = _first_delivery()[:-2] + late
    R.build_all(spark, raw_df(spark, first), layout)
    # The only session of March 10 turns out to have begun on March 9.
    begun = [dict(late[0], event_timestamp=late[0]["event_timestamp"] - DAY_US, event_date="20240309", _table_suffix="20240309")]
    R.refresh_incremental(spark, raw_df(spark, first + begun), layout, dt.date(2024, 3, 11))
    got = T.read_stored(spark, layout.path(T.SESSIONS), S.SESSIONS_MART)
    assert sorted(r.session_id for r in got.collect()) == sorted([f"{1000 + d}-111.1700000000" for d in range(5, 10)] + ["1010-9.9"])
    assert got.where("session_id = '1010-9.9'").first().session_date == dt.date(2024, 3, 9)
    assert T.high_water_mark(spark, layout.path(T.SESSIONS), "session_date") == dt.date(2024, 3, 9)


def _titled(rows):
    return [dict(r, event_params=[*r["event_params"], p("page_title", s=f"t{k % 2}"), p("Page_Title", s="other"), p("depth", i=k)])
            for k, r in enumerate(rows)]


def test_new_parameters_become_columns_of_the_whole_history(spark, scratch):
    raw, layout, as_of = raw_df(spark, _titled(_first_delivery())), R.Layout(f"{scratch}/tables"), dt.date(2024, 3, 10)
    R.build_all(spark, raw, layout)
    before = {t: T.read_stored(spark, layout.path(t), T.TABLES[t][0]).collect() for t in (T.WIDE, T.MART)}
    with pytest.raises(T.SchemaMismatch):
        R.refresh_incremental(spark, raw, layout, as_of, custom_params=["page_title", "depth"])
    for table, rows in before.items():
        assert sorted(T.read_stored(spark, layout.path(table), T.TABLES[table][0]).collect()) == sorted(rows)
        assert "page_title" not in spark.read.parquet(layout.path(table)).columns

    assert R.refresh_or_rebuild(spark, raw, layout, as_of, custom_params=["page_title", "depth"]) is None
    want = sorted((f"/d{r['event_params'][1]['value']['string_value'].rsplit('/d')[-1]}", f"t{k % 2}", str(k))
                  for k, r in enumerate(_titled(_first_delivery())))
    mart = lambda: sorted(tuple(r) for r in spark.read.parquet(layout.path(T.MART)).select("page_path", "page_title", "depth").collect())
    assert mart() == want
    assert R.refresh_or_rebuild(spark, raw, layout, as_of, custom_params=["depth", "page_title"]) is not None
    assert mart() == want


def test_new_parameters_are_refused_before_any_table_is_written(spark, scratch):
    layout = R.Layout(f"{scratch}/tables")
    R.build_all(spark, raw_df(spark, _first_delivery()), layout)
    before = {t: T.high_water_mark(spark, layout.path(t), date_col) for t, (_, date_col) in T.TABLES.items()}
    with pytest.raises(T.SchemaMismatch):
        R.refresh_incremental(spark, raw_df(spark, _second_delivery()), layout, dt.date(2024, 3, 11), custom_params=["depth"])
    assert {t: T.high_water_mark(spark, layout.path(t), date_col) for t, (_, date_col) in T.TABLES.items()} == before


def test_parameters_cannot_take_the_name_of_a_column(spark):
    for names in (["Country"], ["page_path"], ["x", "X"]):
        with pytest.raises(ValueError, match="cannot be added"):
            M.custom_columns(names)


def test_a_later_run_catches_up_tables_that_a_broken_run_left(spark, scratch):
    layout, day = R.Layout(f"{scratch}/tables"), lambda d: dt.date(2024, 3, d)
    R.build_all(spark, raw_df(spark, _first_delivery()), layout)
    runs = [(day(10), None)]
    for run, tables in ((11, (T.BASE, T.PARAMS)), (14, T.TABLES)):
        rows = _second_delivery() + (_day_rows(13, "20240313") if run == 14 else [])
        runs.append((day(run), R.refresh_incremental(spark, raw_df(spark, rows), layout, day(run), tables=tables)))
        if run == 11:
            assert T.high_water_mark(spark, layout.path(T.WIDE), "event_date") == day(10)
    wrote = {(r.table_name, r.partition_date.day): (r.row_count, r.last_run.day) for r in R.last_writers(spark, layout, runs).collect()}
    assert {d: wrote[T.BASE, d][1] for d in (5, 8, 9, 10, 11, 13)} == {5: 10, 8: 10, 9: 11, 10: 14, 11: 14, 13: 14}
    assert {d: wrote[T.WIDE, d][1] for d in (5, 9, 10, 11, 13)} == {5: 10, 9: 10, 10: 14, 11: 14, 13: 14}
    assert wrote[T.SESSIONS, 13] == (1, 14) and len(wrote) == 5 * 8


def test_archived_events_end_where_the_mart_begins(spark):
    mart = M.events_mart(M.events_wide(M.base_events(raw_df(spark, _first_delivery()))))
    archive = spark.createDataFrame([("a1", dt.date(2024, 3, 7), None), ("a2", dt.date(2024, 3, 8), "x"), ("a1", dt.date(2024, 3, 7), None)],
                                    "event_id string, event_date date, event_name string")
    got = M.events_with_archive(mart, archive, dt.date(2024, 3, 8))
    assert got.columns == mart.columns
    assert sorted((r.event_date.day, r.event_id == "a1") for r in got.collect()) == [(7, True)] * 2 + [(8, False)] * 2 + [(9, False)] * 2 + [(10, False)] * 2
