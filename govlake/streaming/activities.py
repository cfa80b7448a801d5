"""Structured Streaming loads of landed activity files.

``start_activity_fact_stream`` keeps the gold activity fact current as files
land. The fact holds each event once, from its earliest landing, as plain rows in
buckets of (client, Id). A micro-batch is reduced to one row for each key and
looked up there: events not yet stored are appended, and only days that hold an
event for which an earlier landing arrives are written anew. So a replayed batch
changes nothing. No watermark is used: files arrive up to 28 days late, in any
order, and none may be dropped.

Hourly view counts are windows over the same fact, so each event counts once
whatever batch brought it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from govlake.functions.scalars import user_key, utc_instant
from govlake.operators import activity as A
from govlake.sources.buckets import BucketedTable
from govlake.sources.tables import LANDED_SCHEMAS

FACT_SCHEMA = ("client string, Id string, activity_date date, CreationTime string, Activity string, "
               "UserId string, ReportId string, WorkspaceId string, IsSuccess boolean, "
               "first_landed_at timestamp")
FACT_COLUMNS = [column.split()[0] for column in FACT_SCHEMA.split(", ")]
FACT_KEYS = ["client", "Id"]
#: Folder of an event's row: the day of the file that brought it first. It stays when an earlier landing names another day.
FACT_PARTITION = "stored_day"


def activity_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed activity files in ``source`` (a folder or a path pattern) as a stream, with the declared landed schema."""
    reader = spark.readStream.schema(LANDED_SCHEMAS["activity_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def activity_fact(spark: SparkSession, gold_path: str) -> BucketedTable:
    """The stored fact, made when missing."""
    schema = spark.createDataFrame([], f"{FACT_SCHEMA}, dwh_date date, {FACT_PARTITION} date").schema
    return BucketedTable(spark, gold_path, schema, FACT_KEYS, (FACT_PARTITION,))


def merge_batch(batch: DataFrame, gold_path: str) -> None:
    """Bring the fact up to date with landed events, whatever order they come in.

    Events move once, to the task of their bucket: there they are reduced, looked up and
    written. Only the list of days to write anew reaches the driver. An empty fact takes them
    straight away, with no copy kept for the lookup.
    """
    fact = activity_fact(batch.sparkSession, gold_path)
    values = ["first_landed_at", *[c for c in FACT_COLUMNS if c not in (*FACT_KEYS, "first_landed_at")]]
    stored = fact.read().select(*FACT_KEYS, F.struct(*values).alias("_held"), F.col(FACT_PARTITION).alias("_day"))
    # Keys without a tenant can't be looked up in buckets; the landed tables have none.
    events = (A.distinct_events(fact.by_bucket(batch.where(F.col("client").isNotNull())))
              .withColumn("dwh_date", F.to_date("first_landed_at")))
    if stored.isEmpty():
        fact.append(events.withColumn(FACT_PARTITION, F.col("activity_date")), placed=True)
        return
    looked_up = events.join(stored, FACT_KEYS, "left")
    news = looked_up.where(F.col("_held").isNull() | (F.struct(*values) < F.col("_held"))).checkpoint()
    new, better = news.where(F.col("_held").isNull()), news.where(F.col("_held").isNotNull())
    fact.append(new.drop("_held", "_day").withColumn(FACT_PARTITION, F.col("activity_date")), placed=True)
    days = [row["_day"] for row in better.select("_day").distinct().collect()]
    if days:
        kept = fact.read().where(F.coalesce(F.col(FACT_PARTITION).isin([d for d in days if d]), F.lit(None in days)))
        better = better.drop("_held").withColumnRenamed("_day", FACT_PARTITION)
        fact.replace_partitions(kept.join(better.select(*FACT_KEYS), FACT_KEYS, "left_anti").unionByName(better))


def start_activity_fact_stream(spark: SparkSession, source: str, gold_path: str, checkpoint: str,
                               max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the incremental gold activity load; ``available_now`` processes what has landed and stops."""
    activity_fact(spark, gold_path)  # readable before the first file lands
    writer = (activity_stream(spark, source, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: merge_batch(df, gold_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_activity_fact(spark: SparkSession, gold_path: str) -> DataFrame:
    """The gold activity fact: one row per (client, Id), from its earliest landing."""
    return activity_fact(spark, gold_path).read().select(*FACT_COLUMNS)


def hourly_view_counts(fact: DataFrame) -> DataFrame:
    """Report views and distinct viewers per tenant, report and UTC hour."""
    hour = F.window("creation_ts", "1 hour")
    return (fact.where(F.col("Activity") == "ViewReport")
            .withColumn("creation_ts", utc_instant("CreationTime"))
            .where(F.col("creation_ts").isNotNull())
            .groupBy("client", "ReportId", hour.alias("w"), user_key("UserId").alias("viewer"))
            .agg(F.count(F.lit(1)).alias("views"))
            .groupBy("client", "ReportId", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))
            .agg(F.sum("views").cast("bigint").alias("views"), F.count("viewer").alias("viewers")))
