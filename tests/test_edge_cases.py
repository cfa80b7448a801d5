"""Edge cases of the flattening, paging, matching and merging rules, on rows built here.

All identifiers, names and addresses below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from govlake.operators import activity, costs, pages, scans

DAY = dt.date(2024, 1, 30)
LANDED = dt.datetime(2024, 1, 30, 7, 0, 0)


def scan_frame(spark, workspaces, extra=None, client="t0"):
    body = {"workspaces": workspaces}
    body.update(extra or {})
    return spark.createDataFrame(
        [(client, DAY, 0, "scan-1", LANDED, json.dumps(body))],
        "client string, snapshot_date date, batch_no int, scan_id string, landed_at timestamp, body string")


# The worked example of one workspace with members, a report with its own user, a dataflow and an empty list.
EXAMPLE = {
    "id": "w1", "name": "Finance",
    "users": [
        {"graphId": "u1", "emailAddress": "u1@example.com", "displayName": "One", "groupUserAccessRight": "Admin"},
        {"graphId": "u2", "displayName": None, "groupUserAccessRight": "Viewer"},
    ],
    "reports": [{"id": "r1", "name": "Sales", "pages": 3,
                 "users": [{"graphId": "u3", "reportUserAccessRight": "Read"}]}],
    "dataflows": [{"objectId": "f1", "name": "Load", "enabled": True}],
    "datasets": [],
}


def ordered(items):
    return sorted(items, key=lambda t: tuple(str(x) for x in t))


def rows(df, *cols):
    return ordered(tuple(r[c] for c in cols) for r in df.collect())


def test_worked_example(spark):
    model = scans.ScanModel(scan_frame(spark, [EXAMPLE]))
    assert rows(model.silver_users(), "graphId", "emailAddress", "displayName") == [
        ("u1", "u1@example.com", "One"), ("u2", "", None)]
    assert rows(model.user_access(), "userID", "objectID", "accessType", "objectType") == [
        ("u1", "w1", "Admin", "workspace"), ("u2", "w1", "Viewer", "workspace"), ("u3", "r1", "Read", "report")]
    assert rows(model.workspace_content(), "workspaceID", "objectID", "objectType") == [
        ("w1", "f1", "dataflow"), ("w1", "r1", "report")]
    dims = {r["collection"]: r["attributes"] for r in model.object_dimensions().collect()}
    assert dims == {"reports": {"id": "r1", "name": "Sales"}, "dataflows": {"objectId": "f1", "name": "Load"}}


def test_string_attributes_are_judged_per_value(spark):
    obj = {"id": "o1", "a": "1", "b": 1, "c": True, "d": None, "e": "2024-01-30", "Id": "X", "f": [1], "g": {}}
    model = scans.ScanModel(scan_frame(spark, [{"id": "w", "things": [obj]}]))
    (row,) = model.object_dimensions().collect()
    assert row["object_type"] == "thing"
    assert row["attributes"] == {"id": "o1", "a": "1", "e": "2024-01-30", "Id": "X"}


def test_object_id_falls_back_to_object_id(spark):
    objs = [{"objectId": "a"}, {"id": None, "objectId": "b"}, {"id": "", "objectId": "c"}, {"id": "d", "objectId": "z"},
            {"name": "no id"}]
    model = scans.ScanModel(scan_frame(spark, [{"id": "w", "items": objs}]))
    assert rows(model.workspace_content(), "objectID") == [("a",), ("b",), ("c",), ("d",)]
    rejects = model.rejects().collect()
    assert [r["reason"] for r in rejects] == ["missing_object_id"]


def test_object_type_strips_every_trailing_s(spark):
    model = scans.ScanModel(scan_frame(spark, [{"id": "w", "access": [{"id": "1"}], "reportss": [{"id": "2"}]}]))
    assert rows(model.workspace_content(), "objectType") == [("acce",), ("report",)]


def test_principals_without_graph_id_or_right_are_rejected(spark):
    ws = {"id": "w", "users": [{"graphId": "u1"}, {"groupUserAccessRight": "Admin"}, {}, {"graphId": "u2",
          "xUserAccessRight": "B", "aUserAccessRight": "A"}]}
    model = scans.ScanModel(scan_frame(spark, [ws]))
    assert rows(model.workspace_grants(), "userID", "accessType") == [("u2", "A")]
    assert rows(model.rejects(), "reason") == [("missing_access_right",), ("missing_graph_id",), ("missing_graph_id",)]
    assert rows(model.silver_users(), "graphId") == [("u1",), ("u2",)]


def test_scan_without_data_sources_keeps_its_workspaces(spark):
    model = scans.ScanModel(scan_frame(spark, [{"id": "w"}]))
    assert model.scan_workspaces().count() == 1
    assert model.datasources().count() == 0
    error = spark.createDataFrame([("t0", DAY, 1, "scan-2", LANDED, '{"error": {"code": "x"}}')],
                                  "client string, snapshot_date date, batch_no int, scan_id string, "
                                  "landed_at timestamp, body string")
    assert scans.ScanModel(error).scan_workspaces().count() == 0


def page_frame(spark, pages_):
    return spark.createDataFrame([("t0", DAY, no, LANDED + dt.timedelta(seconds=i), body)
                                  for i, (no, body) in enumerate(pages_)],
                                 "client string, snapshot_date date, page_no int, landed_at timestamp, body string")


def test_error_page_is_replaced_by_its_retry_and_empty_pages_add_nothing(spark):
    df = page_frame(spark, [(0, '{"value": [{"id": "a"}]}'), (1, '{"error": "throttled"}'),
                            (1, '{"value": [{"id": "b"}, {"id": null}]}'), (2, '{"value": []}'),
                            (3, '{"value": [{"id": "c"}]}')])
    assert rows(pages.workspace_rows(df), "id") == ordered([(None,), ("a",), ("b",), ("c",)])


def test_scan_batches_of_0_100_and_101_ids(spark):
    for n, expected in [(0, []), (100, [100]), (101, [100, 1])]:
        body = json.dumps({"value": [{"id": f"w{i:03d}"} for i in range(n)]})
        got = pages.scan_batches(page_frame(spark, [(0, body)])).orderBy("batch_no").collect()
        assert [r["batch_size"] for r in got] == expected
        if n:
            assert got[0]["workspace_ids"][0] == "w000"


def test_licence_responses_empty_object_dropped_empty_list_kept(spark):
    df = spark.createDataFrame(
        [("t0", DAY, "u1", 200, LANDED, "{}"), ("t0", DAY, "u2", 200, LANDED, '{"value": []}'),
         ("t0", DAY, "u3", 429, LANDED, '{"error": "slow down"}'), ("t0", DAY, "u4", 404, LANDED, None),
         ("t0", DAY, "u5", 200, LANDED, '{"value": [{"skuId": "s1", "skuPartNumber": "P1"}, {"skuId": null}]}')],
        "client string, snapshot_date date, user_id string, status_code smallint, landed_at timestamp, body string")
    got = {r["user_id"]: (r["sku_ids"], r["license_count"]) for r in pages.user_licenses(df).collect()}
    assert got == {"u2": ([], 0), "u5": (["s1"], 2)}


def test_missing_days_for_a_tenant_without_files(spark):
    tenants = spark.createDataFrame([("t0", "bi", True, DAY)], "client string, service string, enabled boolean, "
                                                               "onboarded_on date")
    events = spark.createDataFrame([], "client string, activity_date date")
    got = activity.missing_activity_days(tenants, events, dt.date(2024, 3, 1)).collect()
    assert len(got) == 29
    assert min(r["missing_date"] for r in got) == dt.date(2024, 2, 2)


def test_views_keep_the_last_half_second_and_drop_the_next_midnight(spark):
    base = {"client": "t0", "activity_date": DAY, "file_name": "t0_activities_30012024", "landed_at": LANDED,
            "Activity": "ViewReport", "UserId": "a@t0.example"}
    evs = [dict(base, Id="1", CreationTime="2024-01-30T23:59:59.500Z"),
           dict(base, Id="2", CreationTime="2024-01-31T00:00:00Z"),
           dict(base, Id="3", CreationTime="not a time")]
    schema = ("client string, activity_date date, file_name string, landed_at timestamp, Id string, "
              "CreationTime string, Activity string, UserId string")
    df = spark.createDataFrame([tuple(e[c.split()[0]] for c in schema.split(", ")) for e in evs], schema)
    for c in ["Operation", "UserKey", "ReportId", "ReportName", "WorkspaceId", "DatasetId", "ConsumptionMethod"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.withColumn("IsSuccess", F.lit(True))
    assert [r["Id"] for r in activity.report_views(df).collect()] == ["1"]


def test_prefix_tenant_codes_match_ambiguously(spark):
    tenants = spark.createDataFrame([("t1", "cloud"), ("t10", "cloud"), ("t3", "bi")], "client string, service string")
    registry = spark.createDataFrame([("t10-sub-a", "s1", True), ("T3-sub-x", "s2", True), ("t1-secret", "s3", True)],
                                     "name string, subscription_id string, enabled boolean")
    got = rows(costs.subscription_match(tenants, registry), "client", "name", "ambiguous")
    assert got == [("t1", "t10-sub-a", True), ("t10", "t10-sub-a", True)]


def test_overlapping_cost_responses_count_once_newest_wins(spark):
    def body(rows_):
        cols = [{"name": n} for n in ["Cost", "UsageDate", "ResourceGroupName", "ResourceType", "MeterCategory",
                                      "Currency"]]
        return json.dumps({"properties": {"columns": cols, "rows": rows_}})
    df = spark.createDataFrame(
        [("t0", "s", "s_historical_costs", "Last365Days", LANDED, body([[1.0, 20240101, "RG", "vm", "C", "EUR"]])),
         ("t0", "s", "s_costs_02012024", "Custom", LANDED + dt.timedelta(days=1),
          body([[2.0000005, 20240101, "rg", "vm", "C", "EUR"], [3, 20240101, "rg", "vm", "C", "EUR"]]))],
        "client string, subscription_id string, file_name string, timeframe string, landed_at timestamp, body string")
    (row,) = costs.spend_history(costs.cost_rows(df)).collect()
    assert (row["resource_group"], str(row["cost"])) == ("rg", "5.000001")
