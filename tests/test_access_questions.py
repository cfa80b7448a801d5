"""Who holds unused or outdated access, and what scans list, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from govlake.operators import governance, scans
from govlake.sources.tables import LANDED_SCHEMAS

OLD, NEW = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
GRANTS = "client string, snapshot_date date, userID string, objectID string, accessType string, objectType string"
DIRECTORY = "client string, snapshot_date date, id string, userPrincipalName string, accountEnabled boolean"


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_grants_without_use(spark):
    grants = spark.createDataFrame([
        ("a", NEW, "viewer", "r1", "Read", "report"), ("a", NEW, "viewer", "r2", "Read", "report"),
        ("a", NEW, "by mail", "r1", "Owner", "report"), ("a", NEW, "unlisted", "r1", "Read", "report"),
        ("a", NEW, "viewer", "w1", "Admin", "workspace"), ("a", OLD, "viewer", "r3", "Read", "report"),
        ("b", OLD, "viewer", "r1", "Read", "report")], GRANTS)
    directory = spark.createDataFrame([
        ("a", NEW, "viewer", "V@x", True), ("a", OLD, "unlisted", "gone@x", True), ("b", NEW, "viewer", "v@x", True)], DIRECTORY)
    users = spark.createDataFrame([("a", NEW, "by mail", "M@x"), ("a", OLD, "unlisted", "gone@x")],
                                  "client string, snapshot_date date, graphId string, emailAddress string")
    views = spark.createDataFrame([("a", "r1", "v@X"), ("a", "r1", "m@x"), ("a", "r1", "gone@x"), ("a", None, "v@x")],
                                  "client string, ReportId string, UserId string")
    assert found(governance.grants_without_use(grants, grants, users, directory, directory, views)) == [
        ("a", "unlisted", "r1", "Read", False), ("a", "viewer", "r2", "Read", True), ("b", "viewer", "r1", "Read", True)]


def test_disabled_users_with_access(spark):
    directory = spark.createDataFrame([
        ("a", NEW, "twice", "t@x", True), ("a", NEW, "twice", "t@x", False), ("a", OLD, "enabled again", "e@x", False),
        ("a", NEW, "enabled again", "e@x", True), ("a", NEW, "no grant", "n@x", False), ("a", NEW, "unknown", "u@x", None),
        ("b", OLD, "enabled again", "e@x", False)], DIRECTORY)
    grants = spark.createDataFrame([
        ("a", NEW, "twice", "r1", "Admin", "report"), ("a", NEW, "twice", "r1", "Read", "report"), ("a", NEW, "twice", "w1", "Admin", "workspace"),
        ("a", OLD, "no grant", "r1", "Read", "report"), ("a", NEW, "enabled again", "r1", "Read", "report"),
        ("a", NEW, "unknown", "r1", "Read", "report"), ("b", OLD, "enabled again", "r1", "Read", "report")], GRANTS)
    result = governance.disabled_users_with_access(directory, directory, grants, grants)
    assert found(result.select("client", "user_id", "grants", "objects", "admin_grants")) == [
        ("a", "twice", 3, 2, 2), ("b", "enabled again", 1, 1, 0)]


def scan_model(spark, *bodies: tuple[str, object]) -> scans.ScanModel:
    rows = [("a", NEW, n, scan_id, dt.datetime(2024, 1, 3), body if isinstance(body, str) else json.dumps(body))
            for n, (scan_id, body) in enumerate(bodies)]
    return scans.ScanModel(spark.createDataFrame(rows, LANDED_SCHEMAS["scan_results"]))


def test_datasources_once_a_day_with_the_smallest_scan(spark):
    source = {"datasourceId": "d1", "datasourceType": "Sql", "gatewayId": "g", "connectionDetails": {"server": "s", "port": 1, "database": "b"}}
    turned = {**source, "connectionDetails": {"database": "b", "server": "s"}}
    model = scan_model(spark, ("2", {"datasourceInstances": [source, source]}), ("1", {"workspaces": [], "datasourceInstances": [turned, {"datasourceId": "d2"}]}),
                       ("0", {"workspaces": []}), ("3", '{"datasourceInstances": ['))
    assert found(model.datasources()) == [
        ("a", NEW, "1", "d1", "Sql", "g", {"server": "s", "database": "b"}), ("a", NEW, "1", "d2", None, None, None)]


def test_workspace_objects_of_any_collection(spark):
    model = scan_model(spark, ("1", {"workspaces": [
        {"id": "w1", "name": "n", "users": [{"graphId": "u"}], "reports": [{"id": "r", "n": 1.5}] * 2, "glasss": [{"id": None}], "datasets": []}]}))
    rows = [(r["workspace_id"], r["collection"], r["object_type"], json.loads(r["object_json"])) for r in model.workspace_objects().collect()]
    assert sorted(rows, key=str) == [("w1", "glasss", "gla", {"id": None})] + [("w1", "reports", "report", {"id": "r", "n": 1.5})] * 2
