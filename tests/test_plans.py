"""Physical plans: native expressions only, pruned nested reads, pruned partitions."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark import schema as S
from tidemark.plans import models as M
from tidemark.plans import refresh as R
from tidemark.sinks import tables as T
from tidemark.sources.export import read_export, rows_of_days, scan_shards, select_shards


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schema(df):
    """Full schema the Parquet scans read (the plan text truncates it)."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return " ".join(leaves.apply(i).requiredSchema().simpleString() for i in range(leaves.size())
                    if leaves.apply(i).nodeName().startswith("Scan"))


def test_models_run_without_python_and_read_only_what_they_use(spark, data_dir):
    raw = read_export(spark, f"{data_dir}/sf0.001/export_events.parquet")
    sessions = M.sessions_mart(M.events_wide(M.base_events(raw)))
    plan = _plan(sessions)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    schema = _read_schema(sessions)
    # Only the nested leaves the models use are read.
    for unused in ("items", "user_ltv", "ecommerce", "user_properties", "sub_continent", "app_info"):
        assert unused not in schema, unused
    assert "browser" in schema and "event_params" in schema


def test_shard_filter_and_partition_filter_reach_the_scan(spark, data_dir, scratch):
    raw = read_export(spark, f"{data_dir}/sf0.001/export_events.parquet")
    pushed = _plan(raw.where(F.col(S.SUFFIX).startswith("intraday_")).select("event_name"))
    assert "PushedFilters: [IsNotNull(_table_suffix), StringStartsWith(_table_suffix,intraday_)]" in pushed

    path = f"{scratch}/base"
    T.full_refresh(M.base_events(raw), path, "event_date")
    recent = T.read_stored(spark, path, S.BASE_EVENTS).where(F.col("event_date") >= F.lit(dt.date(2024, 3, 28)))
    plan = _plan(recent.select("event_id"))
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2024-03-28" in plan


def test_a_repeated_incremental_run_changes_nothing(spark, data_dir, scratch):
    raw = read_export(spark, f"{data_dir}/odd/export_events.parquet")
    layout = R.Layout(f"{scratch}/tables")
    R.build_all(spark, raw, layout)
    R.refresh_incremental(spark, raw, layout, dt.date(2024, 3, 30))
    first = {n: T.read_stored(spark, layout.path(n), s).collect() for n, (s, _) in T.TABLES.items()}
    R.refresh_incremental(spark, raw, layout, dt.date(2024, 3, 30))
    for n, (s, _) in T.TABLES.items():
        again = T.read_stored(spark, layout.path(n), s).collect()
        assert sorted(map(str, again)) == sorted(map(str, first[n])), n


def test_refresh_filters_name_the_shards_at_the_scan(spark, data_dir):
    raw = read_export(spark, f"{data_dir}/sf0.001/export_events.parquet")
    days = _plan(rows_of_days(raw, [dt.date(2024, 3, 28), dt.date(2024, 3, 29)]).select("event_name"))
    assert "PushedFilters: [In(_table_suffix, [20240328,20240329,intraday_20240328,intraday_20240329" in days
    recent = _plan(select_shards(raw, dt.date(2024, 3, 28)).select("event_name"))
    assert "GreaterThanOrEqual(_table_suffix,20240328)" in recent


def test_shard_folders_are_read_as_one_table_and_only_recent_ones_opened(spark, data_dir, scratch):
    stacked = read_export(spark, f"{data_dir}/sf0.001/export_events.parquet").select(*S.EXPORT_COLUMNS)
    names = ["20240301", "20240329", "intraday_20240329", "intraday_20240330"]
    for name in names:
        rows = stacked.where(F.col(S.SUFFIX) == name).drop(S.SUFFIX)
        # One shard has a column that is not declared and lacks one that is.
        (rows.drop("items").withColumn("extra", F.lit(1)) if name == "20240301" else rows).write.parquet(f"{scratch}/events_{name}")
    stacked.limit(1).write.parquet(f"{scratch}/other_20240301")
    got = scan_shards(spark, scratch)
    assert got.columns == S.EXPORT_COLUMNS
    text = lambda df: sorted(r[0] for r in df.drop("items").select(F.to_json(F.struct("*"))).collect())
    assert text(got) == text(stacked.where(F.col(S.SUFFIX).isin(names)))
    files = scan_shards(spark, scratch, since=dt.date(2024, 3, 29)).inputFiles()
    assert files and all("events_20240301" not in f for f in files)


def test_a_build_without_a_start_date_keeps_every_day(spark, data_dir, scratch):
    raw = read_export(spark, f"{data_dir}/sf0.001/export_events.parquet")
    layout = R.Layout(f"{scratch}/tables")
    R.build_all(spark, raw, layout)
    first = [T.read_stored(spark, layout.path(t), T.TABLES[t][0]).agg(F.min("event_date")).first()[0] for t in (T.WIDE, T.MART)]
    assert first[0] == first[1] < M.CUTOVER_DATE
