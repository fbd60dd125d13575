import datetime as dt

from export_rows import DAY_US, MAR10_LOCAL_US, p, raw_df, row
from tidemark.plans import audits as A
from tidemark.quality import checks as Q
from tidemark.quality.suite import Check, repeated_values, run_checks


def test_null_counts_cover_every_column_in_one_pass(spark):
    df = spark.createDataFrame([(None, "x"), (None, None), ("a", "b")], "a string, b string")
    got = {r.column_name: r.null_rows for r in Q.null_counts(df, ["a", "b"]).collect()}
    assert got == {"a": 2, "b": 1}


def test_flag_params_report_non_boolean_text(spark):
    df = spark.createDataFrame([("outbound", "true"), ("outbound", "TRUE"), ("outbound", "1"),
                                ("session_engaged", "1"), ("session_engaged", "1"), ("other", "x"),
                                ("outbound", None)], "param_key string, param_value string")
    got = {(r.param_key, r.param_value): r.n_rows for r in Q.check_flag_params(df).collect()}
    assert got == {("outbound", "1"): 1, ("session_engaged", "1"): 2}


def test_suite_reports_failures_as_warnings_and_missing_columns_as_errors(spark):
    df = spark.createDataFrame([("k1", "mobile"), ("k1", "smart tv"), (None, None)], "event_id string, device_type string")
    suite = [Check("t", "event_id", "not_null"), Check("t", "event_id", "unique"),
             Check("t", "device_type", "accepted_values", ("desktop", "mobile", "tablet")),
             Check("t", "session_id", "not_null"), Check("absent", "event_id", "unique")]
    got = {(r.table_name, r.column_name, r.check_name): (r.failures, r.status) for r in run_checks(spark, {"t": df}, suite).collect()}
    assert got == {("t", "event_id", "not_null"): (1, "warn"), ("t", "event_id", "unique"): (1, "warn"),
                   ("t", "device_type", "accepted_values"): (1, "warn"), ("t", "session_id", "not_null"): (None, "error"),
                   ("absent", "event_id", "unique"): (None, "error")}


def test_uniqueness_counts_values_and_shuffles_hashes_of_them(spark):
    df = spark.createDataFrame([(k,) for k in ["a", "a", "a", "b", "b", "", "", "c", None, None]], "event_id string")
    repeated = repeated_values(df, "event_id")
    assert sorted(r["count"] for r in repeated.collect()) == [2, 2, 3]
    assert "string" not in repeated.drop("count").schema.simpleString()


def test_reconciliation_counts_dropped_added_and_shared_events(spark):
    t = MAR10_LOCAL_US + 1
    shared = [row(t + k, params=[p("n", i=k)]) for k in range(3)]
    rows = ([dict(r, _table_suffix="20240310") for r in shared]
            + [dict(r, _table_suffix="intraday_20240310") for r in shared[:2]]
            + [row(t + 9, suffix="intraday_20240310"), row(t + 9, suffix="intraday_20240310")]
            + [row(t + DAY_US, suffix="intraday_20240311")])
    got = [r.asDict() for r in A.intraday_daily_reconciliation(raw_df(spark, rows)).collect()]
    assert got == [{"shard_date": dt.date(2024, 3, 10), "daily_events": 3, "intraday_events": 3, "in_both": 2,
                    "only_daily": 1, "only_intraday": 1}]


def test_key_collisions_separate_repeats_from_distinct_rows(spark):
    a = row(MAR10_LOCAL_US, params=[p("x", i=1)])
    b = dict(a, event_bundle_sequence_id=7)
    rows = [a, a, b, dict(a, _table_suffix="intraday_20240310"), row(MAR10_LOCAL_US + 5)]
    got = [(r.n_rows, r.n_shards, r.n_distinct_rows) for r in A.event_key_collisions(raw_df(spark, rows)).collect()]
    assert got == [(4, 2, 3)]


def test_freshness_grades_by_age_of_newest_shard(spark):
    raw = raw_df(spark, [row(MAR10_LOCAL_US, suffix="20240310"), row(MAR10_LOCAL_US, suffix="intraday_20240311")])
    grade = {h: A.source_freshness(raw, dt.datetime(2024, 3, 11) + dt.timedelta(hours=h)).first()
             for h in (10, 30, 40)}
    assert [grade[h].status for h in (10, 30, 40)] == ["pass", "warn", "error"]
    assert grade[30].age_hours == 30.0


def test_shard_profile_joins_landed_files(spark):
    raw = raw_df(spark, [row(MAR10_LOCAL_US, client="a"), row(MAR10_LOCAL_US + 2, client="b"),
                         row(MAR10_LOCAL_US, client="a", suffix="intraday_20240311")])
    files = spark.createDataFrame(
        [(1, "events_20240310", "export_events", "f1", dt.datetime(2024, 3, 11, 8), 10),
         (1, "events_20240310", "export_events", "f1", dt.datetime(2024, 3, 11, 8), 10)],
        "file_id long, table_name string, source_table string, file_path string, landed_at timestamp, n_bytes long")
    got = {r._table_suffix: (r.rows, r.clients, r.files) for r in A.shard_profile({"export_events": raw}, files).collect()}
    assert got == {"20240310": (2, 2, 1), "intraday_20240311": (1, 1, 0)}
