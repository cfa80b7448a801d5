"""Tables in buckets of their key: lookups that leave stored rows in place, and replacements that survive a stop."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from govlake.plans import lake
from govlake.sources.buckets import BucketedTable
from govlake.sources.lake import file_names
from govlake.sources.tables import LANDED_SCHEMAS
from govlake.streaming import activities as S


def folder() -> str:
    return f"{tempfile.mkdtemp(prefix='govlake-buckets-')}/table"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_later_columns_are_added_and_the_table_opens_by_its_path(spark):
    rows = spark.createDataFrame([("a", 1)], "id string, v int")
    table = BucketedTable(spark, folder(), rows.schema, ["id"], buckets=3)
    table.append(rows)
    table.append(spark.createDataFrame([("b", "x")], "id string, w string"))
    spark.sql(f"DROP TABLE {table.name}")  # as in a new session
    again = BucketedTable(spark, table.path, rows.schema, ["id"])
    assert again.buckets == 3 and sorted(map(tuple, again.read().select("id", "v", "w").collect())) == [("a", 1, None), ("b", None, "x")]
    rows.write.parquet(other := folder())
    with pytest.raises(ValueError):
        BucketedTable(spark, other, rows.schema, ["id"])


def test_a_replacement_that_stopped_halfway_is_completed(spark):
    rows = spark.createDataFrame([("a", 1, 1), ("b", 1, 1), ("c", 2, 2)], "id string, v int, part int")
    table = BucketedTable(spark, folder(), rows.schema, ["id"], ("part",))
    table.append(rows)
    # The rows of a replacement are written, and then the writer stops.
    spark.createDataFrame([("a", 9, 1)], rows.schema).write.parquet(f"{table.path}/_replacing/stopped")
    again = BucketedTable(spark, table.path, rows.schema, ["id"], ("part",))
    assert sorted(map(tuple, again.read().collect())) == [("a", 9, 1), ("c", 2, 2)]
    again.append(spark.createDataFrame([("d", 0, 1)], rows.schema))
    assert BucketedTable(spark, table.path, rows.schema, ["id"], ("part",)).read().count() == 3


def event(key: str, landed: int, day: int = 5, user: str = "u") -> tuple:
    """A landed activity event made up for the test."""
    values = {"client": "t1", "activity_date": dt.date(2024, 1, day), "file_name": "f", "landed_at": dt.datetime(2024, 1, landed), "Id": key, "UserId": user}
    return tuple(values.get(column.split()[0]) for column in LANDED_SCHEMAS["activity_events"].split(", "))


def test_the_stored_fact_holds_each_event_once(spark):
    path = folder()

    def load(*events):
        S.merge_batch(spark.createDataFrame(list(events), LANDED_SCHEMAS["activity_events"]), path)
        files = {r["f"] for r in spark.read.parquet(path).select(F.input_file_name().alias("f")).collect()}
        rows = spark.read.parquet(path).select("Id", "UserId", F.dayofmonth("activity_date"), F.dayofmonth("dwh_date")).collect()
        return sorted(map(tuple, rows)), files

    first, files = load(event("a", 9), event("a", 8, user="v"), event("b", 9), event("c", 9, day=6))
    assert first == [("a", "v", 5, 8), ("b", "u", 5, 9), ("c", "u", 6, 9)]
    assert load(event("a", 9), event("c", 10, day=6)) == (first, files)
    # An earlier landing that puts the event on another day rewrites the day that holds it, and no other.
    second, later = load(event("b", 7, day=4, user="w"), event("d", 9, day=6))
    assert second == [("a", "v", 5, 8), ("b", "w", 4, 7), ("c", "u", 6, 9), ("d", "u", 6, 9)]
    assert {f for f in files if "stored_day=2024-01-06" in f} < later and not {f for f in files if "stored_day=2024-01-05" in f} & later


def test_silver_and_gold_rows_carry_their_load_day(spark):
    schema = "client string, snapshot_date date, id string, name string"
    day = lambda n: dt.date(2024, 1, n)
    path = folder()
    lake.load_gold_table(spark.createDataFrame([("a", day(2), "1", "x"), ("a", day(3), "1", "y"), ("a", day(3), "2", "z")], schema), path, ["client", "id"], [], "t")
    lake.load_gold_table(spark.createDataFrame([("a", day(1), "1", "w"), ("a", day(4), "3", "v")], schema), path, ["client", "id"], [], "t")
    assert sorted((r["id"], r["name"], r["dwh_date"].day) for r in spark.read.parquet(path).collect()) == [("1", "x", 2), ("2", "z", 3), ("3", "v", 4)]


def test_placed_rows_make_one_file_for_each_bucket(spark):
    rows = spark.range(400).select(F.col("id").cast("string").alias("id"), F.col("id").alias("v"))
    table = BucketedTable(spark, folder(), rows.schema, ["id"], buckets=4)
    table.append(table.by_bucket(rows).checkpoint(), placed=True)
    files = table.read().groupBy(F.input_file_name()).count().collect()
    assert len(files) == 4 and sum(f["count"] for f in files) == 400


def test_a_gold_load_computes_its_batch_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(client: str) -> str:
        computed.add(1)
        return client

    rows = spark.createDataFrame([("a", dt.date(2024, 1, n), str(n)) for n in (1, 2, 3)], "client string, snapshot_date date, id string")
    audit = lake.load_gold_table(rows.withColumn("client", F.udf(counted)("client")), folder(), ["client", "id"], [], "t")
    assert sorted((r["rows_seen"], r["rows_added"]) for r in audit.collect()) == [(1, 1)] * 3 and computed.value == 3


def test_an_empty_fact_takes_events_without_a_second_copy(spark):
    path = folder()
    S.activity_fact(spark, path)
    checkpoints = spark.sparkContext.getCheckpointDir()
    before = file_names(spark, checkpoints)
    S.merge_batch(spark.createDataFrame([event("a", 9), event("a", 8, user="v"), event("b", 9)], LANDED_SCHEMAS["activity_events"]), path)
    assert file_names(spark, checkpoints) == before
    assert sorted((r["Id"], r["UserId"]) for r in S.read_activity_fact(spark, path).collect()) == [("a", "v"), ("b", "u")]
