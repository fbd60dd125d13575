from export_rows import raw_df
from test_refresh import _day_rows
from tidemark.sinks import publish as P
from tidemark.sinks import tables as T


def _rows():
    rows = []
    for d in range(5, 9):
        rows += _day_rows(d, f"202403{d:02d}")
    return rows


def test_full_mode_stores_five_documented_tables(spark, scratch):
    got = P.publish_layers(spark, raw_df(spark, _rows()), f"{scratch}/pub", env="ci", mode="full").collect()
    objects = {(r.database_name, r.object_name): (r.object_type, r.partition_column) for r in got}
    assert objects == {
        ("dbt_base_ci", T.BASE): ("table", "event_date"),
        ("dbt_intm_ci", T.PARAMS): ("table", "event_date"),
        ("dbt_intm_ci", T.WIDE): ("table", "event_date"),
        ("dbt_marts_ci", T.MART): ("table", "event_date"),
        ("dbt_marts_ci", T.SESSIONS): ("table", "session_date"),
    }
    sessions = spark.table(f"dbt_marts_ci.{T.SESSIONS}")
    assert sessions.count() == 4
    assert sessions.schema["session_id"].metadata["comment"] == P.COLUMN_COMMENTS["session_id"]


def test_light_mode_keeps_base_as_a_view_and_stores_only_marts(spark, scratch):
    raw_path = f"{scratch}/raw"
    raw_df(spark, _rows()).write.parquet(raw_path)
    got = P.publish_layers(spark, spark.read.parquet(raw_path), f"{scratch}/pub", env="prod", mode="light",
                           raw_path=raw_path).collect()
    objects = {(r.database_name, r.object_name): r.object_type for r in got}
    assert objects == {("dbt_base", T.BASE): "view", ("dbt_marts", T.MART): "table",
                       ("dbt_marts", T.SESSIONS): "table"}
    assert spark.table(f"dbt_base.{T.BASE}").count() == len(_rows())
    comments = {c.name: c.description for c in spark.catalog.listColumns(f"dbt_base.{T.BASE}")}
    assert comments["client_id"] == P.COLUMN_COMMENTS["client_id"]
