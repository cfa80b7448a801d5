"""Page chains, published keys and name listings on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from govlake.operators.monitoring import freshness, page_chain_faults
from govlake.plans import gold
from govlake.sources.lake import landed_names


def faults(spark, *pages: tuple) -> set[tuple]:
    rows = spark.createDataFrame([("l", n, token, link) for n, token, link in pages], "listing string, page_no int, token string, link string")
    return {(r["page_no"], r["fault"]) for r in page_chain_faults(rows, ["listing"]).collect()}


def test_chains_of_any_length_are_followed_to_their_end(spark):
    whole = [(n, f"t{n}", f"t{n + 1}" if n < 40 else None) for n in range(41)]
    assert faults(spark, *whole) == set()
    assert faults(spark, *whole[:20], *whole[21:]) == {(19, "dead_link")} | {(n, "unreached") for n in range(21, 41)}


def test_circles_forks_and_missing_starts(spark):
    assert faults(spark, (0, "a", "b"), (1, "b", "a"), (2, "c", "b")) == {(2, "unreached")}
    assert faults(spark, (0, "a", None), (1, "b", "x")) == {(1, "unreached"), (1, "dead_link")}
    assert faults(spark, (1, "b", None)) == {(1, "unreached")} and faults(spark, (0, None, None)) == set()


def test_published_rows_keep_their_numbers(spark):
    path, schema = f"{tempfile.mkdtemp(prefix='govlake-published-')}/dim", "client string, id string, name string"
    keys = lambda table: {(r["client"], r["id"]): r["key"] for r in table.collect()}
    first = keys(gold.publish_dimension(spark.createDataFrame([("a", "1", "x"), ("b", "1", "y"), ("a", None, "z")], schema), path, "key", ["client", "id"]))
    assert first[(None, None)] == 0 and sorted(first.values()) == [0, 1, 2, 3]
    later = keys(gold.publish_dimension(spark.createDataFrame([("a", "1", "new name"), ("a", "2", "w"), ("a", None, "z")], schema), path, "key", ["client", "id"]))
    assert later == first | {("a", "2"): 4}


def test_events_point_to_one_user_whatever_the_case(spark):
    event = lambda key, user, report: ("a", key, dt.date(2024, 1, 5), user, report, None)
    events = spark.createDataFrame([event("1", "U@x", "r"), event("2", "none@x", "R"), event("3", None, None)],
                                   "client string, Id string, activity_date date, UserId string, ReportId string, WorkspaceId string")
    dimensions = {
        "dim_users": spark.createDataFrame([("a", "g2", "u@X", 1), ("a", "g1", "u@x", 2), ("b", "g0", "u@x", 3), ("a", "g", "", 4), (None, None, None, 0)], "client string, graphId string, emailAddress string, user_key long"),
        "dim_reports": spark.createDataFrame([("a", "r", 7), ("b", "R", 8), (None, None, 0)], "client string, object_id string, report_key long"),
        "dim_workspaces": spark.createDataFrame([(None, None, 0)], "client string, id string, workspace_key long")}
    found = {r["Id"]: (r["date_key"], r["graphId"], r["user_key"], r["report_key"], r["workspace_key"]) for r in gold.publish_activities(events, dimensions).collect()}
    assert found == {"1": (20240105, "g1", 2, 7, 0), "2": (20240105, None, 0, 0, 0), "3": (20240105, None, 0, 0, 0)}


def test_days_behind_count_from_the_freshest_tenant(spark):
    day = lambda n: dt.date(2024, 1, n)
    rows = spark.createDataFrame([("a", day(1)), ("a", day(3)), ("b", day(2))], "client string, dwh_date date")
    found = freshness({"t": rows, "u": rows.where("client = 'b'")}).collect()
    assert {(r["table_name"], r["client"], r["rows"], r["days_behind"]) for r in found} == {("t", "a", 2, 0), ("t", "b", 1, 1), ("u", "b", 1, 0)}


def test_files_in_subfolders_are_listed(spark):
    root = tempfile.mkdtemp(prefix="govlake-files-")
    spark.range(3).select(F.col("id").cast("string").alias("value"), "id").write.mode("overwrite").partitionBy("id").text(root)
    assert landed_names(spark, root).where("name like 'part-%'").count() == 3
