"""Versions of objects with the days on which they were valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from govlake.functions.scalars import sorted_entries

VERSION = ["client", "collection", "object_id"]


def object_history(versions: DataFrame, days: DataFrame) -> DataFrame:
    """One row for each unbroken run of scanned days on which an object had the same attributes.

    ``versions`` has client, snapshot_date, collection, object_id and attributes
    (repeats allowed); ``days`` lists each tenant's scanned days, which decide what
    counts as unbroken. ``is_current`` marks runs that reach the tenant's latest day.
    """
    calendar = days.select("client", "snapshot_date").distinct()
    by_day = Window.partitionBy("client").orderBy("snapshot_date")
    numbered = calendar.select("client", "snapshot_date", F.row_number().over(by_day).alias("day_no"),
                               F.lead("snapshot_date").over(by_day).isNull().alias("is_latest"))
    rows = (versions.select(*VERSION, "snapshot_date", sorted_entries("attributes").alias("entries")).distinct()
            .join(numbered, ["client", "snapshot_date"]))
    in_order = Window.partitionBy(*VERSION, "entries").orderBy("day_no")
    return (rows.withColumn("run", F.col("day_no") - F.row_number().over(in_order))
            .groupBy(*VERSION, "entries", "run")
            .agg(F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to"),
                 F.bool_or("is_latest").alias("is_current"))
            .select(*VERSION, F.map_from_entries("entries").alias("attributes"), "valid_from", "valid_to", "is_current"))


def versions_on_days(history: DataFrame, days: DataFrame) -> DataFrame:
    """The daily versions that a history stands for, on those of ``days`` that it covers."""
    calendar = days.groupBy("client").agg(F.collect_set("snapshot_date").alias("scanned"))
    valid = F.filter("scanned", lambda day: day.between(F.col("valid_from"), F.col("valid_to")))
    return history.join(calendar, "client").select(*VERSION, "attributes", F.explode(valid).alias("snapshot_date"))
