"""Writes, reruns and restarts: what the lake jobs must guarantee."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
import time
from pathlib import Path

from pyspark.sql import functions as F

from govlake.operators import activity, scans
from govlake.plans import lake
from govlake.sources.lake import read_json, read_parquet, replace_partitions, write_json
from govlake.sources.tables import read_landed
from govlake.streaming import activities as S
from tests.conftest import landed_dirs


def new_dir() -> str:
    return tempfile.mkdtemp(prefix="govlake-lake-")


def test_empty_rerun_replaces_a_requested_partition(spark):
    path = f"{new_dir()}/t"
    requested = spark.createDataFrame([("t0", dt.date(2024, 1, 30))], "client string, snapshot_date date")
    first = spark.createDataFrame([("t0", dt.date(2024, 1, 30), "x")], "client string, snapshot_date date, v string")
    replace_partitions(first, path, ["client", "snapshot_date"], requested)
    assert read_parquet(spark, path, first.schema).count() == 1
    replace_partitions(first, path, ["client", "snapshot_date"], requested)
    assert read_parquet(spark, path, first.schema).count() == 1
    replace_partitions(first.limit(0), path, ["client", "snapshot_date"], requested)
    assert read_parquet(spark, path, first.schema).count() == 0


def test_a_partition_without_tenant_is_replaced_too(spark):
    path, schema = f"{new_dir()}/t", "client string, v string"
    rows = spark.createDataFrame([(None, "x"), ("a", "y")], schema)
    replace_partitions(rows, path, ["client"], rows)
    replace_partitions(rows.where("client = 'a'"), path, ["client"], rows)
    assert [tuple(r) for r in read_parquet(spark, path, schema).select("client", "v").collect()] == [("a", "y")]


def test_gold_load_rerun_adds_nothing(spark, smallest_dir=None):
    from tests.conftest import landed_dirs

    data_dir = landed_dirs()[0]
    scan_rows = read_landed(spark, data_dir, "scan_results")
    model = scans.ScanModel(scan_rows)
    path = f"{new_dir()}/fact_user_access"
    keys = ["client", "userID", "objectID", "accessType", "objectType"]
    audit = lake.load_gold_table(model.user_access(), path, keys, [], "fact_user_access").collect()
    loaded = read_parquet(spark, path).count()
    assert loaded == sum(r["rows_added"] for r in audit)
    assert loaded == model.user_access().select(*keys).distinct().count()
    again = lake.load_gold_table(model.user_access(), path, keys, [], "fact_user_access").collect()
    assert sum(r["rows_added"] for r in again) == 0
    assert not any(r["initial_load"] for r in again)
    assert read_parquet(spark, path).count() == loaded


def test_spend_fact_rerun_changes_nothing(spark):
    from tests.conftest import landed_dirs

    responses = read_landed(spark, landed_dirs()[0], "cost_responses")
    path = f"{new_dir()}/fact_cloud_spend"
    first = sorted(map(tuple, lake.load_cost_history(responses, path).collect()))
    files = {r[0] for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(path).select("path").collect()}
    second = sorted(map(tuple, lake.load_cost_history(responses, path).collect()))
    files_after = {r[0] for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                   .load(path).select("path").collect()}
    assert first == second
    assert files == files_after


def _cost_response(name: str, landed: int, *lines: tuple[float, int, str]) -> tuple:
    """A cost response made up for the test, from (cost, day, resource group)."""
    columns = [{"name": n} for n in ("Cost", "UsageDate", "ResourceGroupName", "ResourceType", "MeterCategory", "Currency")]
    body = {"properties": {"columns": columns, "rows": [[cost, day, group, "vm", "m", "EUR"] for cost, day, group in lines]}}
    return "t1", "s1", name, "Custom", dt.datetime(2024, 3, landed), json.dumps(body)


def test_spend_fact_touches_only_months_of_new_responses(spark):
    from govlake.sources.tables import LANDED_SCHEMAS

    def load(*responses):
        return lake.load_cost_history(spark.createDataFrame(list(responses), LANDED_SCHEMAS["cost_responses"]), path)

    def february(fact):
        rows = fact.where(F.col("usage_month") == F.lit(dt.date(2024, 2, 1))).collect()
        return sorted((r["usage_date"].day, r["resource_group"], float(r["cost"])) for r in rows)

    path = f"{new_dir()}/fact"
    assert load().count() == 0
    first = load(_cost_response("a", 1, (1, 20240105, "g"), (2, 20240205, "g"), (4, 20240205, "G"), (5, 20240206, "g")))
    assert first.count() == 3 and february(first) == [(5, "g", 6.0), (6, "g", 5.0)]
    # January's files are deliberately made unreadable: a load that spoke of February only must not notice.
    broken = list(Path(path, "usage_month=2024-01-01").glob("*.parquet"))
    for file in broken:
        file.write_bytes(b"no table")
    assert february(load(_cost_response("b", 2, (7, 20240205, "G"), (8, 20240207, "g")))) == [(5, "g", 7.0), (6, "g", 5.0), (7, "g", 8.0)]
    assert february(load(_cost_response("late", 1, (9, 20240205, "g")))) == [(5, "g", 7.0), (6, "g", 5.0), (7, "g", 8.0)]
    assert broken and all(file.read_bytes() == b"no table" for file in broken)


def test_activity_stream_with_restarts_equals_the_batch_result(spark):
    from tests.conftest import landed_dirs

    events = read_landed(spark, landed_dirs()[0], "activity_events")
    source = new_dir()
    # Land the table as one file per tenant-day landing, as the extract job would.
    (events.repartition(1, "client", "file_name", "landed_at")
     .write.partitionBy("landed_at").parquet(f"{source}/staged"))
    staged = spark.read.parquet(f"{source}/staged")
    landing_dir = f"{source}/landing"
    (staged.select(*events.columns).repartition(6, "client", "file_name").write.parquet(landing_dir))
    gold, checkpoint = f"{source}/gold", f"{source}/checkpoint"
    for _ in range(2):
        q = S.start_activity_fact_stream(spark, landing_dir, gold, checkpoint, max_files_per_trigger=2)
        q.awaitTermination()
    streamed = S.read_activity_fact(spark, gold)
    from govlake.operators.activity import distinct_events

    batch = distinct_events(events)
    assert streamed.count() == batch.count()
    assert streamed.select("client", "Id").distinct().count() == streamed.count()
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0
    # A replay of every file through a fresh checkpoint adds nothing either.
    q = S.start_activity_fact_stream(spark, landing_dir, gold, f"{source}/checkpoint-2")
    q.awaitTermination()
    assert S.read_activity_fact(spark, gold).count() == batch.count()


def _landed_event(landed: dt.datetime, user: str) -> dict:
    """An activity row made up for the test; columns left out are null."""
    return {"client": "t1", "activity_date": dt.date(2024, 1, 5), "file_name": "f", "landed_at": landed, "Id": "e1",
            "CreationTime": "2024-01-05T10:30:00Z", "Activity": "ViewReport", "UserId": user, "ReportId": "r1"}


def test_streams_keep_the_earliest_landing_whichever_file_is_read_first(spark):
    from govlake.plans import streams
    from govlake.sources.tables import LANDED_SCHEMAS

    data_dir, schema = new_dir(), LANDED_SCHEMAS["activity_events"]
    for day, user in ((9, "late@x"), (5, "early@x")):
        row = _landed_event(dt.datetime(2024, 1, day), user)
        names = [f.name for f in schema.fields] if not isinstance(schema, str) else spark.createDataFrame([], schema).columns
        (spark.createDataFrame([tuple(row.get(n) for n in names)], schema).coalesce(1)
         .write.mode("append").parquet(f"{data_dir}/activity_events.parquet"))
        time.sleep(1)  # files are read by age
    fact = streams.incremental_activities(spark, data_dir, max_files_per_trigger=1).collect()
    assert [(r["UserId"], r["first_landed_at"].day) for r in fact] == [("early@x", 5)]
    hours = streams.report_views_hourly_stream(spark, data_dir, max_files_per_trigger=1).collect()
    assert [(r["window_start"].hour, r["views"], r["viewers"]) for r in hours] == [(10, 1, 1)]


def test_object_columns_keep_their_meaning_and_lost_collections_stay_listed(spark):
    root, schema = new_dir(), "client string, snapshot_date date, collection string, object_type string, object_id string, attributes map<string,string>"
    row = lambda collection, attributes: ("t1", dt.date(2024, 1, 5), collection, "x", "1", attributes)
    first = lake.object_tables(spark.createDataFrame([row("reports", {"id": "1"}), row("notebooks", {"id": "2"})], schema), root)
    second = lake.object_tables(spark.createDataFrame([row("reports", {"id": "1", "Id": "3"})], schema), root)
    assert first["reports"].first()["id"] == "1"
    assert second["reports"].drop("Id_2").first()["id"] == "1" and second["reports"].first()["Id_2"] == "3"
    assert second["notebooks"].count() == 0


def test_json_round_trips(spark):
    path, schema = new_dir(), "a int, b string"
    rows = [(i, f"x {i}") for i in range(10)]
    write_json(spark.createDataFrame(rows, schema).coalesce(1), f"{path}/lines")
    assert sorted(map(tuple, read_json(spark, f"{path}/lines", schema).collect())) == rows
    for name, text, n in (("array", '[\n {"a": 1, "b": "é"},\n {"a": 2}\n]', 2), ("object", '{\n "a": 1\n}', 1)):
        Path(f"{path}/{name}.json").write_text(text, encoding="utf-8")
        assert read_json(spark, f"{path}/{name}.json", schema, documents=True).count() == n


def test_anomalies_spare_steady_users_and_flag_a_first_bulk_export(spark):
    from govlake.operators.activity import activity_anomalies

    # Users and events are made up for the test.
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    rows = [("t1", "steady", day(n), "ViewReport") for n in range(20) for _ in range(10)]
    rows += [("t1", "steady", day(15), "ExportReport")] * 50 + [("t1", "new", day(3), "ViewReport")] * 50
    found = activity_anomalies(spark.createDataFrame(rows, "client string, user string, day date, Activity string")).collect()
    assert [(r["user"], r["day"], r["metric"]) for r in found] == [("steady", day(15), "exports")]


def test_bronze_to_silver_reports_every_fixed_table(spark):
    from tests.conftest import landed_dirs

    data_dir = landed_dirs()[0]
    report = lake.bronze_to_silver_run(spark, data_dir)
    days = (read_landed(spark, data_dir, "scan_results").select("client", "snapshot_date")
            .unionByName(read_landed(spark, data_dir, "workspace_pages").select("client", "snapshot_date"))
            .distinct().count())
    fixed = report.where(F.col("table_name").isin(lake.FIXED_SILVER_TABLES))
    assert fixed.count() == days * len(lake.FIXED_SILVER_TABLES)
    assert report.where(F.col("table_name") == "reports").count() > 0


def moves_rows_to_join(spark, make) -> bool:
    """Whether the plan of ``make()`` shuffles both sides of a join when all tables count as large."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = make()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Join" in plan
    return "BroadcastHashJoin" not in plan or "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def test_stored_rows_stay_in_place_when_wanted_days_are_read(spark):
    scans_landed = read_landed(spark, landed_dirs()[0], "scan_results")
    assert not moves_rows_to_join(spark, lambda: lake.store_scans(scans_landed, f"{new_dir()}/scans"))


def test_events_stay_in_place_when_the_latest_landing_is_found(spark):
    events = read_landed(spark, landed_dirs()[0], "activity_events")
    assert not moves_rows_to_join(spark, lambda: activity.report_views(events))
