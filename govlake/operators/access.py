"""Access-governance questions answered from the silver scan tables.

Inputs are the DataFrames produced by ``govlake.operators.scans``. Day-over-day
comparisons count each row for its own snapshot day and for the next one, so
one grouping by the full row key finds what only one of two days holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from govlake.functions.scalars import access_right, json_array, json_members, json_string

GRANT_COLUMNS = ["userID", "objectID", "accessType", "objectType"]


def consecutive_days(day_rows: DataFrame, day_col: str = "snapshot_date") -> DataFrame:
    """(client, prev_day, day) for each day of a client after its first.

    The input is reduced to distinct (client, day) first: a calendar with one
    row per tenant-day, small enough that ordering it per tenant is cheap.
    """
    days = day_rows.select("client", F.col(day_col).alias("day")).distinct()
    w = Window.partitionBy("client").orderBy("day")
    return (days.withColumn("prev_day", F.lag("day").over(w))
            .where(F.col("prev_day").isNotNull()))


def _on_day(rows: DataFrame, pairs: DataFrame, side: str) -> DataFrame:
    """Attach each row to the day pairs where its snapshot day plays ``side`` (day or prev_day)."""
    joined = rows.join(pairs.withColumn("snapshot_date", F.col(side)), ["client", "snapshot_date"])
    return joined.drop("snapshot_date")


def present_on_pairs(rows: DataFrame, key_cols: list[str], day_rows: DataFrame) -> DataFrame:
    """Where each key is found in each pair of consecutive days: ``now``, ``before`` or both.

    ``rows`` has client, snapshot_date and ``key_cols``; ``day_rows`` decides
    which days exist. Output: client, snapshot_date (the later day), the key
    columns, now and before. Every row is emitted once for its own day and once
    for the next, and one grouping brings both sides together (null equals null).
    """
    days = day_rows.select("client", "snapshot_date").distinct()
    in_order = Window.partitionBy("client").orderBy("snapshot_date")
    calendar = days.select("client", "snapshot_date", F.lag("snapshot_date").over(in_order).isNotNull().alias("compared"),
                           F.lead("snapshot_date").over(in_order).alias("next_day"))
    sides = F.array(
        F.struct(F.when(F.col("compared"), F.col("snapshot_date")).alias("day"), F.lit(True).alias("is_now")),
        F.struct(F.col("next_day").alias("day"), F.lit(False).alias("is_now")))
    return (rows.join(calendar, ["client", "snapshot_date"])
            .select("client", F.explode(sides).alias("side"), *key_cols)
            .where(F.col("side.day").isNotNull())
            .groupBy("client", F.col("side.day").alias("snapshot_date"), *key_cols)
            .agg(F.bool_or("side.is_now").alias("now"), F.bool_or(~F.col("side.is_now")).alias("before")))


def snapshot_diff(rows: DataFrame, key_cols: list[str], day_rows: DataFrame,
                  added: str = "added", removed: str = "removed") -> DataFrame:
    """Rows present on a day but not the previous one, and the reverse, by exact key.

    Output: client, snapshot_date (the later day), change and the key columns.
    """
    return (present_on_pairs(rows, key_cols, day_rows).where(F.col("now") != F.col("before"))
            .select("client", "snapshot_date", F.when(F.col("now"), added).otherwise(removed).alias("change"), *key_cols))


def access_changes(user_access: DataFrame, scan_results: DataFrame) -> DataFrame:
    """Grants added and removed between consecutive snapshot days of each tenant."""
    return snapshot_diff(user_access, GRANT_COLUMNS, scan_results)


def report_owner_changes(elements: DataFrame, scan_results: DataFrame) -> DataFrame:
    """Report owners gained and lost between consecutive snapshot days of each tenant.

    ``owners_left`` counts the report's owners on the later day and
    ``report_present`` tells whether the report still exists then. Each report
    also yields a row without owner, so presence and owners come from one
    reading of the scans.
    """
    reports = elements.where(F.col("members").isNotNull() & F.col("object_id").isNotNull() & (F.col("object_type") == "report"))
    people = F.filter(F.transform(json_array("element", "$.users"), lambda p: F.when(
        access_right(json_members(p)) == "Owner", json_string(p, "$.graphId"))), lambda x: x.isNotNull())
    holders = reports.select("client", "snapshot_date", F.col("object_id").alias("report_id"), F.explode(F.concat(
        F.array(F.lit(None).cast("string")), F.coalesce(people, F.array().cast("array<string>")))).alias("user_id"))
    report_day = Window.partitionBy("client", "snapshot_date", "report_id")
    is_owner = F.col("user_id").isNotNull()
    return (present_on_pairs(holders, ["report_id", "user_id"], scan_results)
            .withColumn("owners_left", F.count_if(F.col("now") & is_owner).over(report_day))
            .withColumn("report_present", F.bool_or(F.col("now") & ~is_owner).over(report_day))
            .where(is_owner & (F.col("now") != F.col("before")))
            .select("client", "snapshot_date", "report_id", "user_id",
                    F.when(F.col("now"), "gained").otherwise("lost").alias("change"), "owners_left", "report_present"))


def object_names(dimensions: DataFrame) -> DataFrame:
    """Per tenant-day object: the smallest non-null ``name`` or ``displayName`` attribute."""
    names = dimensions.select(
        "client", "snapshot_date", "object_type", "object_id",
        F.explode(F.array(F.try_element_at("attributes", F.lit("name")),
                          F.try_element_at("attributes", F.lit("displayName")))).alias("name"))
    return (names.groupBy("client", "snapshot_date", "object_type", "object_id")
            .agg(F.min("name").alias("name")))


def content_changes(content: DataFrame, dimensions: DataFrame, scan_results: DataFrame) -> DataFrame:
    """Objects added, removed or renamed between consecutive snapshot days."""
    pairs = consecutive_days(scan_results)
    objects = (content.select("client", "snapshot_date",
                              F.col("objectType").alias("object_type"),
                              F.col("objectID").alias("object_id"))
               .distinct()
               .join(object_names(dimensions), ["client", "snapshot_date", "object_type", "object_id"],
                     "left"))
    cur = (_on_day(objects, pairs, "day").withColumnRenamed("name", "new_name")
           .withColumn("on_day", F.lit(True)))
    prev = (_on_day(objects, pairs, "prev_day").withColumnRenamed("name", "old_name")
            .withColumn("on_prev", F.lit(True)))
    keys = ["client", "day", "prev_day", "object_type", "object_id"]
    both = cur.join(prev, keys, "full_outer")
    change = (F.when(F.col("on_prev").isNull(), F.lit("added"))
              .when(F.col("on_day").isNull(), F.lit("removed"))
              .when(~F.col("old_name").eqNullSafe(F.col("new_name")), F.lit("renamed")))
    return (both.select("client", F.col("day").alias("snapshot_date"), change.alias("change"),
                        "object_type", "object_id", "old_name", "new_name")
            .where(F.col("change").isNotNull()))


def report_reach(user_access: DataFrame, content: DataFrame) -> DataFrame:
    """Per snapshot day, who reaches each report: by a grant on it or on a workspace containing it.

    Output: client, snapshot_date, report_id, user_id, via, where ``via`` is
    ``report:<right>`` or ``workspace:<right>``. Groups are not expanded; a
    report in two workspaces gets both workspaces' members.
    """
    reports = (content.where(F.col("objectType") == "report")
               .select("client", "snapshot_date", F.col("workspaceID").alias("workspace_id"),
                       F.col("objectID").alias("report_id"))
               .distinct())
    report_ids = reports.select("client", "snapshot_date", "report_id").distinct()
    direct = (user_access.where(F.col("objectType") == "report")
              .select("client", "snapshot_date", F.col("objectID").alias("report_id"),
                      F.col("userID").alias("user_id"),
                      F.concat(F.lit("report:"), "accessType").alias("via"))
              .join(report_ids, ["client", "snapshot_date", "report_id"], "left_semi"))
    via_workspace = (user_access.where(F.col("objectType") == "workspace")
                     .select("client", "snapshot_date", F.col("objectID").alias("workspace_id"),
                             F.col("userID").alias("user_id"),
                             F.concat(F.lit("workspace:"), "accessType").alias("via"))
                     .join(reports, ["client", "snapshot_date", "workspace_id"])
                     .select("client", "snapshot_date", "report_id", "user_id", "via"))
    return direct.unionByName(via_workspace).distinct()


def effective_report_access(user_access: DataFrame, content: DataFrame) -> DataFrame:
    """Who reaches each report (inputs restricted to one snapshot day per tenant)."""
    return report_reach(user_access, content).select("client", "report_id", "user_id", "via").distinct()


def email_domain(email) -> F.Column:
    """Lower-cased, trimmed text after the last ``@`` of an address."""
    return F.lower(F.trim(F.substring_index(email, "@", -1)))


def external_principal_grants(user_access: DataFrame, users: DataFrame) -> DataFrame:
    """Grants whose holder's email domain differs from ``<client>.example``."""
    domains = (users.where(F.col("emailAddress").isNotNull() & (F.col("emailAddress") != ""))
               .select("client", "snapshot_date", F.col("graphId").alias("userID"),
                       email_domain(F.col("emailAddress")).alias("email_domain"))
               .distinct())
    return (user_access.join(domains, ["client", "snapshot_date", "userID"])
            .where(F.col("email_domain") != F.concat("client", F.lit(".example")))
            .select("client", "userID", "objectID", "objectType", "accessType", "email_domain")
            .distinct())


def workspace_admin_coverage(workspaces: DataFrame, grants: DataFrame) -> DataFrame:
    """Admins and members per scanned workspace; ``no_admin`` when it has no admin."""
    names = (workspaces.where(F.col("workspace_id").isNotNull())
             .select("client", "snapshot_date", "workspace_id",
                     json_string("workspace", "$.name").alias("name"))
             .groupBy("client", "snapshot_date", "workspace_id").agg(F.min("name").alias("name")))
    counts = (grants.groupBy("client", "snapshot_date", F.col("objectID").alias("workspace_id"))
              .agg(F.countDistinct(F.when(F.col("accessType") == "Admin", F.col("userID"))).alias("admins"),
                   F.countDistinct("userID").alias("members")))
    out = names.join(counts, ["client", "snapshot_date", "workspace_id"], "left")
    return out.select("client", "workspace_id", "name",
                      F.coalesce("admins", F.lit(0)).cast("bigint").alias("admins"),
                      F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
                      (F.coalesce("admins", F.lit(0)) == 0).alias("no_admin"))


def _reports(elements: DataFrame) -> DataFrame:
    return (elements.where((F.col("collection") == "reports") & F.col("members").isNotNull())
            .select("client", "snapshot_date", F.col("object_id").alias("report_id"),
                    json_string("element", "$.datasetId").alias("dataset_ref")))


def _dataset_sources(elements: DataFrame) -> DataFrame:
    """(dataset_id, datasource_id) per tenant-day; datasets without usages keep a null source."""
    datasets = elements.where((F.col("collection") == "datasets") & F.col("members").isNotNull())
    return (datasets.select("client", "snapshot_date", F.col("object_id").alias("dataset_id"),
                            F.explode_outer(json_array("element", "$.datasourceUsages")).alias("u"))
            .select("client", "snapshot_date", "dataset_id",
                    json_string("u", "$.datasourceInstanceId").alias("datasource_id"))
            .distinct())


def _source_types(datasources: DataFrame) -> DataFrame:
    return (datasources.groupBy("client", "snapshot_date", F.col("datasourceId").alias("datasource_id"))
            .agg(F.min("datasourceType").alias("datasource_type")))


def dataset_lineage(elements: DataFrame, datasources: DataFrame) -> DataFrame:
    """Report → dataset → data source, with the source type."""
    reports = _reports(elements)
    sources = _dataset_sources(elements)
    dataset_ids = sources.select("client", "snapshot_date", "dataset_id").distinct()
    linked = reports.join(dataset_ids.withColumnRenamed("dataset_id", "dataset_ref")
                          .withColumn("dataset_id", F.col("dataset_ref")),
                          ["client", "snapshot_date", "dataset_ref"], "left")
    with_sources = linked.join(sources, ["client", "snapshot_date", "dataset_id"], "left")
    typed = with_sources.join(_source_types(datasources),
                              ["client", "snapshot_date", "datasource_id"], "left")
    return typed.select("client", "report_id", "dataset_id", "datasource_id", "datasource_type").distinct()


def datasource_usage(elements: DataFrame, datasources: DataFrame) -> DataFrame:
    """Datasets and reports depending on each data source."""
    uses = _dataset_sources(elements).where(F.col("datasource_id").isNotNull())
    report_links = (_reports(elements).where(F.col("dataset_ref").isNotNull())
                    .select("client", "snapshot_date", F.col("dataset_ref").alias("dataset_id"),
                            "report_id").distinct())
    joined = uses.join(report_links, ["client", "snapshot_date", "dataset_id"], "left")
    counts = (joined.groupBy("client", "snapshot_date", "datasource_id")
              .agg(F.countDistinct("dataset_id").alias("datasets"),
                   F.countDistinct("report_id").alias("reports")))
    return (counts.join(_source_types(datasources), ["client", "snapshot_date", "datasource_id"], "left")
            .select("client", "datasource_id", "datasource_type", "datasets", "reports"))


def datasource_exposure(elements: DataFrame, datasources: DataFrame, grants: DataFrame) -> DataFrame:
    """Who can see data from each source: through a dataset that uses it, a report on one, or a workspace holding either.

    ``datasets`` counts the datasets using the source that the principal reaches. Groups are not expanded.
    """
    day = ["client", "snapshot_date"]
    sources = _dataset_sources(elements).where(F.col("dataset_id").isNotNull() & F.col("datasource_id").isNotNull())
    homes = (elements.where(F.col("collection").isin("datasets", "reports") & F.col("members").isNotNull())
             .select(*day, F.col("object_type").alias("type"), F.col("object_id").alias("id"), "workspace_id").distinct())
    used = sources.select(*day, "dataset_id").distinct()
    on_reports = (_reports(elements).select(*day, F.col("dataset_ref").alias("dataset_id"), F.col("report_id").alias("id"))
                  .join(used, [*day, "dataset_id"]).withColumn("type", F.lit("report")))
    objects = used.select("*", F.col("dataset_id").alias("id"), F.lit("dataset").alias("type")).unionByName(on_reports).distinct()
    # What a right may be held on to reach a dataset.
    targets = (objects.select(*day, "dataset_id", "type", "id")
               .unionByName(objects.join(homes, [*day, "type", "id"]).select(*day, "dataset_id", F.lit("workspace").alias("type"), F.col("workspace_id").alias("id")))
               .distinct())
    held = grants.select(*day, F.col("objectType").alias("type"), F.col("objectID").alias("id"), F.col("userID").alias("user_id")).distinct()
    reached = (held.join(targets, [*day, "type", "id"]).groupBy(*day, "user_id", "dataset_id")
               .agg(F.max(F.col("type") == "workspace").alias("via_workspace")))
    exposed = (reached.join(sources, [*day, "dataset_id"]).groupBy(*day, "datasource_id", "user_id")
               .agg(F.count(F.lit(1)).alias("datasets"), F.max("via_workspace").alias("via_workspace")))
    return (exposed.join(_source_types(datasources), [*day, "datasource_id"], "left")
            .select("client", "datasource_id", "user_id", "datasource_type", "datasets", "via_workspace"))


def attribute(name: str) -> F.Column:
    """An object attribute by name; null when the object lacks it."""
    return F.try_element_at("attributes", F.lit(name))


def report_catalog(dimensions: DataFrame, content: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Reports with their workspace and dataset names.

    A report seen with several attribute sets takes the one with the smallest
    name (null names last); a report in several workspaces takes the smallest
    workspace id.
    """
    reports = (dimensions.where(F.col("collection") == "reports")
               .select("client", "snapshot_date", F.col("object_id").alias("report_id"),
                       F.struct(attribute("name").isNull().alias("no_name"), attribute("name").alias("name"),
                                attribute("datasetId").alias("dataset_id"),
                                F.to_json("attributes").alias("all")).alias("pick"))
               .groupBy("client", "snapshot_date", "report_id").agg(F.min("pick").alias("pick"))
               .select("client", "snapshot_date", "report_id",
                       F.col("pick.name").alias("report_name"), F.col("pick.dataset_id").alias("dataset_id")))
    homes = (content.where(F.col("objectType") == "report")
             .groupBy("client", "snapshot_date", F.col("objectID").alias("report_id"))
             .agg(F.min("workspaceID").alias("workspace_id")))
    ws_names = (workspaces.where(F.col("workspace_id").isNotNull())
                .groupBy("client", "snapshot_date", "workspace_id")
                .agg(F.min(json_string("workspace", "$.name")).alias("workspace_name")))
    dataset_names = (dimensions.where(F.col("collection") == "datasets")
                     .groupBy("client", "snapshot_date", F.col("object_id").alias("dataset_id"))
                     .agg(F.min(attribute("name")).alias("dataset_name")))
    return (reports
            .join(homes, ["client", "snapshot_date", "report_id"], "left")
            .join(ws_names, ["client", "snapshot_date", "workspace_id"], "left")
            .join(dataset_names, ["client", "snapshot_date", "dataset_id"], "left")
            .select("client", "report_id", "report_name", "workspace_id", "workspace_name",
                    "dataset_id", "dataset_name"))
