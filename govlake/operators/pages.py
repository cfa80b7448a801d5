"""Paged service responses to tables: workspace listings, directory users, licences.

A page slot (tenant, day, page number) may be landed several times: an error
body followed by the retried page, or the same page landed twice. Only the
latest-landed row whose body parses and holds the expected list counts; rows
identical in every column count once. Selecting that row is an aggregation
over the small key columns plus a semi join, so page bodies are never
shuffled to pick a winner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from govlake.functions.scalars import json_array, json_string, parse_document

PAGE_KEY = ["client", "snapshot_date", "page_no"]


def counted_pages(pages: DataFrame, list_path: str = "$.value") -> DataFrame:
    """Page rows that count, with the parsed list as ``items`` (``array<variant>``)."""
    parsed = (pages.withColumn("items", json_array(parse_document("body"), list_path))
              .where(F.col("items").isNotNull()))
    latest = parsed.groupBy(*PAGE_KEY).agg(F.max("landed_at").alias("landed_at"))
    kept = parsed.join(latest, PAGE_KEY + ["landed_at"], "left_semi")
    return kept.dropDuplicates(PAGE_KEY + ["landed_at", "body"])


def _flag(item: str, path: str):
    return F.try_variant_get(item, path, "boolean")


def workspace_rows(pages: DataFrame) -> DataFrame:
    """Silver workspaces: one row per listed workspace element, values kept as landed."""
    items = counted_pages(pages).select(*PAGE_KEY, F.explode("items").alias("w"))
    return items.select(
        "client", "snapshot_date", "page_no",
        json_string("w", "$.id").alias("id"), json_string("w", "$.name").alias("name"),
        json_string("w", "$.type").alias("type"), json_string("w", "$.state").alias("state"),
        json_string("w", "$.capacityId").alias("capacityId"),
        json_string("w", "$.description").alias("description"),
        _flag("w", "$.isReadOnly").alias("isReadOnly"),
        _flag("w", "$.isOnDedicatedCapacity").alias("isOnDedicatedCapacity"))


def workspace_inventory(pages: DataFrame) -> DataFrame:
    """Each workspace's latest listed state with its first and last listed day."""
    rows = workspace_rows(pages).where(F.col("id").isNotNull())
    latest_day = pages.groupBy("client").agg(F.max("snapshot_date").alias("client_latest"))
    order = F.struct("snapshot_date", "page_no")
    per_id = (rows.groupBy("client", "id")
              .agg(F.max_by(F.struct("name", "type", "state", "capacityId"), order).alias("s"),
                   F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen")))
    return (per_id.join(latest_day, "client", "left")
            .select("client", "id", "s.name", "s.type", "s.state", "s.capacityId", "first_seen",
                    "last_seen", (F.col("last_seen") == F.col("client_latest")).alias("listed_latest")))


def scan_batches(pages: DataFrame, batch_size: int = 100) -> DataFrame:
    """Listed workspace ids of each tenant-day cut into consecutive scan requests.

    Ids are numbered by page, then position; null ids are skipped. Each
    page's offset is the running total of earlier pages' id counts (a window
    over pages, not over workspaces), so numbering needs no per-tenant sort
    of individual ids.
    """
    ids = (counted_pages(pages)
           .select(*PAGE_KEY, F.filter(F.transform("items", lambda w: F.try_variant_get(w, "$.id", "string")),
                                       lambda x: x.isNotNull()).alias("ids")))
    w = (Window.partitionBy("client", "snapshot_date").orderBy("page_no")
         .rowsBetween(Window.unboundedPreceding, -1))
    offsets = ids.withColumn("offset", F.coalesce(F.sum(F.size("ids")).over(w), F.lit(0)))
    numbered = offsets.select("client", "snapshot_date", "offset",
                              F.posexplode("ids").alias("pos", "workspace_id"))
    numbered = numbered.withColumn("n", F.col("offset") + F.col("pos") + 1)
    batches = (numbered.withColumn("batch_no", F.floor((F.col("n") - 1) / batch_size).cast("int"))
               .groupBy("client", "snapshot_date", "batch_no")
               .agg(F.array_sort(F.collect_list(F.struct("n", "workspace_id"))).alias("members")))
    return batches.select("client", "snapshot_date", "batch_no",
                          F.col("members.workspace_id").alias("workspace_ids"),
                          F.size("members").alias("batch_size"))


def directory_users(pages: DataFrame) -> DataFrame:
    """Silver directory users: one row per listed user of each counted page."""
    items = counted_pages(pages).select(*PAGE_KEY, F.explode("items").alias("u"))
    return items.select(
        "client", "snapshot_date", "page_no",
        *[json_string("u", f"$.{c}").alias(c) for c in ("id", "displayName", "userPrincipalName", "mail")],
        _flag("u", "$.accountEnabled").alias("accountEnabled"),
        json_string("u", "$.jobTitle").alias("jobTitle"),
        json_string("u", "$.department").alias("department"))


def user_licenses(responses: DataFrame) -> DataFrame:
    """Licences per directory user and day from the latest counted licence response.

    A response counts when its status is 200 and its body is an object with
    a ``value`` array; ``{"value": []}`` counts with no licences.
    """
    ok = (responses.where(F.col("status_code") == 200)
          .withColumn("items", json_array(parse_document("body"), "$.value"))
          .where(F.col("items").isNotNull()))
    key = ["client", "snapshot_date", "user_id"]
    latest = (ok.groupBy(*key)
              .agg(F.max_by("items", F.struct("landed_at", "body")).alias("items")))

    def field(name: str):
        values = F.transform("items", lambda v: F.try_variant_get(v, f"$.{name}", "string"))
        return F.filter(values, lambda x: x.isNotNull())

    return latest.select(*key, field("skuId").alias("sku_ids"),
                         field("skuPartNumber").alias("sku_part_numbers"),
                         F.size("items").alias("license_count"))


def licence_counts_by_sku(licenses: DataFrame) -> DataFrame:
    """Distinct users holding each product, per tenant and day."""
    return (licenses.select("client", "snapshot_date", "user_id",
                            F.explode(F.array_distinct("sku_part_numbers")).alias("sku_part_number"))
            .groupBy("client", "snapshot_date", "sku_part_number")
            .agg(F.countDistinct("user_id").alias("users")))


def licence_changes(licenses: DataFrame, day_pairs: DataFrame) -> DataFrame:
    """Products assigned and removed per user between consecutive snapshot days.

    ``day_pairs`` has client, prev_day, day. Only users with a counted
    response on both days are compared.
    """
    cur = licenses.join(day_pairs.withColumn("snapshot_date", F.col("day")), ["client", "snapshot_date"]) \
        .select("client", "day", "prev_day", "user_id", F.col("sku_part_numbers").alias("now"))
    prev = licenses.join(day_pairs.withColumn("snapshot_date", F.col("prev_day")), ["client", "snapshot_date"]) \
        .select("client", "day", "prev_day", "user_id", F.col("sku_part_numbers").alias("before"))
    both = cur.join(prev, ["client", "day", "prev_day", "user_id"])
    changes = F.array(
        F.struct(F.lit("assigned").alias("change"), F.array_except("now", "before").alias("skus")),
        F.struct(F.lit("removed").alias("change"), F.array_except("before", "now").alias("skus")))
    exploded = both.select("client", "day", "user_id", F.explode(changes).alias("c"))
    return exploded.select("client", F.col("day").alias("snapshot_date"), "user_id",
                           F.explode("c.skus").alias("sku_part_number"), F.col("c.change").alias("change"))


def activity_page_events(pages: DataFrame) -> DataFrame:
    """Concatenate paged activity responses into events, following continuation tokens.

    ``pages`` has client, activity_date, page_no and body (``activityEventEntities``
    plus ``continuationToken``). Pages are read in page order up to the first
    page without a token; an empty page that carries a token is not the end.
    """
    doc = parse_document("body")
    parsed = pages.select("client", "activity_date", "page_no",
                          json_array(doc, "$.activityEventEntities").alias("items"),
                          F.try_variant_get(doc, "$.continuationToken", "string").alias("token"))
    last_page = (parsed.where(F.col("token").isNull())
                 .groupBy("client", "activity_date").agg(F.min("page_no").alias("last_page")))
    kept = (parsed.join(last_page, ["client", "activity_date"], "left")
            .where(F.col("last_page").isNull() | (F.col("page_no") <= F.col("last_page"))))
    events = kept.select("client", "activity_date", "page_no", F.posexplode("items").alias("pos", "e"))
    return events.select("client", "activity_date",
                         *[json_string("e", f"$.{c}").alias(c)
                           for c in ("Id", "CreationTime", "Activity", "UserId")])
