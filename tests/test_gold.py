"""The daily run, object history, key checks and file exchange on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from govlake.operators import governance
from govlake.plans import gold, lake
from govlake.sources.lake import read_json_records, read_parquet
from govlake.sources.tables import LANDED_SCHEMAS

DAYS = [dt.date(2024, 1, n) for n in range(1, 5)]
LANDED = dt.datetime(2024, 1, 9)


def scan(client: str, day: dt.date, report_name: str | None, owner: str = "u1") -> tuple:
    """A made-up scan of one workspace with at most one report."""
    reports = [] if report_name is None else [
        {"id": "r1", "name": report_name, "users": [{"graphId": owner, "reportUserAccessRight": "Owner"}]}]
    body = {"workspaces": [{"id": "w1", "name": "one", "reports": reports,
                            "users": [{"graphId": "u1", "emailAddress": "a@t.example", "groupUserAccessRight": "Admin"}]}]}
    return client, day, 1, f"{client}-{day}-{report_name}", LANDED, json.dumps(body)


def page(client: str, day: dt.date, value: list, page_no: int = 1) -> tuple:
    return client, day, page_no, LANDED, json.dumps({"@odata.count": len(value), "value": value}, ensure_ascii=False)


def scans_frame(spark, rows):
    return spark.createDataFrame(rows, LANDED_SCHEMAS["scan_results"])


def pages_frame(spark, rows):
    return spark.createDataFrame(rows, LANDED_SCHEMAS["workspace_pages"])


def contents(df) -> list[str]:
    return sorted(str(sorted(row.asDict(recursive=True).items())) for row in df.collect())


def test_days_one_by_one_give_the_same_gold_as_together(spark):
    scans = scans_frame(spark, [scan(c, d, f"name {d.day}") for c in ("a", "b") for d in DAYS[:2]])
    pages = pages_frame(spark, [page(c, d, [{"id": "w1", "name": "one"}]) for c in ("a", "b") for d in DAYS[:2]])
    together, apart = tempfile.mkdtemp(prefix="govlake-day-"), tempfile.mkdtemp(prefix="govlake-day-")
    lake.bronze_to_silver(scans, pages, f"{together}/silver")
    lake.silver_to_gold(lake.stored_silver(spark, f"{together}/silver"), f"{together}/gold")
    for day in DAYS[:2]:
        gold.run_lake_day(scans, pages, f"{apart}/silver", f"{apart}/gold", day, ["a", "b"])
    for table in gold.GOLD_TABLES:
        rows = contents(read_parquet(spark, f"{apart}/gold/{table}"))
        assert rows == contents(read_parquet(spark, f"{together}/gold/{table}")), table
        assert rows or table == "dim_datasets"

    # A later run without the report empties that tenant's partition only, and adds nothing to gold.
    audit = gold.run_lake_day(scans_frame(spark, [scan("a", DAYS[1], None)]), pages, f"{apart}/silver", f"{apart}/gold", DAYS[1], ["a"])
    assert {row["rows_added"] for row in audit.collect()} == {0}
    left = lake.stored_silver(spark, f"{apart}/silver")["dim_reports"].select("client", "snapshot_date")
    assert sorted(map(tuple, left.collect())) == [("a", DAYS[0]), ("b", DAYS[0]), ("b", DAYS[1])]


def test_history_takes_late_and_repeated_days(spark):
    names = ["x", "x", None, "x"]
    rows = [scan("a", day, name) for day, name in zip(DAYS, names)]
    root = tempfile.mkdtemp(prefix="govlake-history-")

    def load(*chosen):
        history = gold.load_object_history(scans_frame(spark, [rows[i] for i in chosen]), root)
        return sorted((r["valid_from"].day, r["valid_to"].day, r["is_current"]) for r in history.collect())

    assert load(0, 3) == [(1, 4, True)]
    assert load(2) == [(1, 1, False), (4, 4, True)]
    assert load(1) == [(1, 2, False), (4, 4, True)]
    assert load(0, 1) == [(1, 2, False), (4, 4, True)]


def test_orphans_are_keys_without_dimension_row_of_the_same_tenant(spark):
    tables = {
        "dim_users": spark.createDataFrame([("a", "u1"), ("b", "u2")], "client string, graphId string"),
        "dim_workspaces": spark.createDataFrame([("a", "w1")], "client string, id string"),
        "dim_reports": spark.createDataFrame([("a", "r1")], "client string, object_id string"),
        "dim_datasets": spark.createDataFrame([], "client string, object_id string"),
        "fact_user_access": spark.createDataFrame(
            [("a", "u1", "r1", "report"), ("a", "u2", "R1", "report"), ("a", "u2", "f", "dataflow")],
            "client string, userID string, objectID string, objectType string"),
        "fact_workspace_content": spark.createDataFrame(
            [("a", "w1", "d1", "dataset"), ("a", None, "r1", "report")],
            "client string, workspaceID string, objectID string, objectType string"),
    }
    activities = spark.createDataFrame([("a", "w2", "r1"), ("a", "w2", None)], "client string, WorkspaceId string, ReportId string")
    assert sorted(map(tuple, gold.orphan_keys(tables, activities).collect())) == [
        ("a", "fact_activities", "WorkspaceId", "dim_workspaces", "w2", 2),
        ("a", "fact_user_access", "objectID", "dim_reports", "R1", 1),
        ("a", "fact_user_access", "userID", "dim_users", "u2", 2),
        ("a", "fact_workspace_content", "objectID", "dim_datasets", "d1", 1),
    ]


def test_a_broken_json_file_raises_an_error(spark):
    path = f"{tempfile.mkdtemp(prefix='govlake-json-')}/t"
    spark.createDataFrame([('{"cut": ', "a")], "value string, client string").write.partitionBy("client").text(path)
    with pytest.raises(Exception, match="MALFORMED"):
        read_json_records(spark, path, "client string").collect()


def test_views_without_access(spark):
    day = DAYS[1]
    views = spark.createDataFrame(
        [("a", day, "direct", "U1@x", "r1"), ("a", day, "workspace", "u2@x", "r1"), ("a", day, "none", "u3@x", "r1"),
         ("a", day, "stranger", "who", "r1"), ("a", DAYS[3], "revoked", "u1@x", "r1"), ("a", day, "gone", "u1@x", "r9"),
         ("a", day, "nobody", None, "r1")],
        "client string, activity_date date, Id string, UserId string, ReportId string")
    grants = spark.createDataFrame(
        [("a", DAYS[0], "1", "r1", "report"), ("a", DAYS[0], "2", "w1", "workspace"), ("a", DAYS[0], "1", "r9", "report"),
         ("a", DAYS[2], "2", "w1", "workspace")],
        "client string, snapshot_date date, userID string, objectID string, objectType string")
    content = spark.createDataFrame([("a", DAYS[0], "w1", "r1", "report"), ("a", DAYS[2], "w1", "r1", "report")],
                                    "client string, snapshot_date date, workspaceID string, objectID string, objectType string")
    logins = spark.createDataFrame([("a", str(n), f"u{n}@x") for n in (1, 2, 3)], "client string, graph_id string, login string")
    found = governance.views_without_access(views, grants, content, grants.select("client", "snapshot_date"), logins)
    assert {row["Id"]: row["mapped"] for row in found.collect()} == {
        "none": True, "stranger": False, "revoked": True, "gone": True, "nobody": False}
