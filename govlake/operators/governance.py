"""Questions that join scans, directory, licences and activity.

Activity is always reduced before it meets the other tables: views collapse to
distinct (tenant, day, user, report) or per-user summaries first, so the hot
service identity that emits a large share of events never turns into one
oversized join group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from govlake.functions.scalars import user_key


def latest_day(rows: DataFrame, day_col: str = "snapshot_date") -> DataFrame:
    """(client, latest_day): each tenant's latest day in ``rows``."""
    return rows.groupBy("client").agg(F.max(day_col).alias("latest_day"))


def on_latest_day(rows: DataFrame, latest: DataFrame, day_col: str = "snapshot_date") -> DataFrame:
    """Rows of each tenant's latest day."""
    return rows.join(latest.withColumnRenamed("latest_day", day_col), ["client", day_col], "left_semi")


def disabled_users_with_access(directory: DataFrame, directory_days: DataFrame,
                               user_access: DataFrame, scan_days: DataFrame) -> DataFrame:
    """Directory accounts disabled on the latest day that still hold grants on the latest scan."""
    users = on_latest_day(directory, latest_day(directory_days))
    disabled = (users.groupBy("client", F.col("id").alias("user_id"))
                .agg(F.max(F.col("accountEnabled") == F.lit(False)).alias("disabled"))
                .where(F.col("disabled")))
    grants = on_latest_day(user_access, latest_day(scan_days)).withColumnRenamed("userID", "user_id")
    counts = (grants.groupBy("client", "user_id")
              .agg(F.count(F.lit(1)).alias("grants"), F.countDistinct("objectID").alias("objects"),
                   F.count_if(F.col("accessType") == "Admin").alias("admin_grants")))
    return counts.join(disabled.select("client", "user_id"), ["client", "user_id"], "left_semi")


def idle_licences(licenses: DataFrame, licence_days: DataFrame, directory: DataFrame,
                  events: DataFrame, look_back_days: int = 29) -> DataFrame:
    """Licensed, enabled directory users without activity in the look-back window.

    The latest day is each tenant's latest licence snapshot; directory rows of
    that day decide who is enabled (any disabled row disables the user; users
    missing from the directory are left out).
    """
    latest = latest_day(licence_days)
    licensed = on_latest_day(licenses, latest).where(F.col("license_count") >= 1)
    dir_rows = on_latest_day(directory, latest)
    enabled = (dir_rows.groupBy("client", "snapshot_date", F.col("id").alias("user_id"))
               .agg(F.min("userPrincipalName").alias("user_principal_name"),
                    F.collect_set(user_key("userPrincipalName")).alias("logins"),
                    F.max(F.col("accountEnabled") == F.lit(False)).alias("any_disabled"))
               .where(~F.coalesce(F.col("any_disabled"), F.lit(False))))
    candidates = licensed.join(enabled, ["client", "snapshot_date", "user_id"])
    active_days = (events.select("client", user_key("UserId").alias("login"), "activity_date")
                   .where(F.col("login").isNotNull()).distinct())
    recent = F.col("activity_date").between(F.date_sub("snapshot_date", look_back_days - 1), F.col("snapshot_date"))
    return (candidates.withColumn("login", F.explode_outer("logins"))
            .join(active_days, ["client", "login"], "left")
            .groupBy("client", "user_id")
            .agg(F.min("user_principal_name").alias("user_principal_name"),
                 F.array_sort(F.array_distinct(F.first("sku_part_numbers"))).alias("sku_part_numbers"),
                 F.max("activity_date").alias("last_activity_date"), F.count_if(recent).alias("recent"))
            .where(F.col("recent") == 0).drop("recent"))


def capacity_view_load(views: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Daily views per dedicated capacity.

    A view's capacity is its workspace's capacity on the latest listing day
    not after the view's day, else on the earliest listing day. Each listing
    counts until the next one that changes the capacity. Views are first reduced
    to (tenant, day, workspace, viewer) with counts, and the lookup runs on
    distinct (tenant, workspace, day) only.
    """
    listed = (workspaces.where(F.col("id").isNotNull())
              .groupBy("client", F.col("id").alias("WorkspaceId"), "snapshot_date")
              .agg(F.max_by("capacityId", "page_no").alias("capacity_id")))
    per_viewer = (views.groupBy("client", "activity_date", "WorkspaceId", user_key("UserId").alias("viewer"))
                  .agg(F.count(F.lit(1)).alias("views")))
    in_order = Window.partitionBy("client", "WorkspaceId").orderBy("snapshot_date")
    changed = (listed.withColumn("earlier", F.lag(F.struct("capacity_id")).over(in_order))
               .where(F.col("earlier").isNull() | ~F.col("earlier.capacity_id").eqNullSafe(F.col("capacity_id"))))
    ranges = changed.select("client", "WorkspaceId", "capacity_id",
                            F.when(F.col("earlier").isNotNull(), F.col("snapshot_date")).alias("valid_from"),
                            F.lead("snapshot_date").over(in_order).alias("valid_until"))
    days = per_viewer.select("client", "WorkspaceId", "activity_date").distinct()
    resolved = (days.join(ranges, ["client", "WorkspaceId"])
                .where((F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("activity_date")))
                       & (F.col("valid_until").isNull() | (F.col("activity_date") < F.col("valid_until"))))
                .select("client", "WorkspaceId", "activity_date", "capacity_id"))
    located = per_viewer.join(resolved, ["client", "WorkspaceId", "activity_date"], "left")
    return (located.groupBy("client", "activity_date", "capacity_id")
            .agg(F.sum("views").cast("bigint").alias("views"),
                 F.countDistinct("WorkspaceId").alias("workspaces"),
                 F.countDistinct("viewer").alias("viewers")))


def _by_day(rows: DataFrame, day_col: str) -> DataFrame:
    return rows.withColumnRenamed(day_col, "day")


def tenant_daily_summary(scan_days: DataFrame, event_days: DataFrame, workspaces: DataFrame,
                         content: DataFrame, user_access: DataFrame, users: DataFrame,
                         views: DataFrame) -> DataFrame:
    """Per tenant and day: workspaces, objects, grants, users, views and viewers (0 when absent)."""
    days = (scan_days.select("client", F.col("snapshot_date").alias("day"))
            .unionByName(event_days.select("client", F.col("activity_date").alias("day"))).distinct())
    parts = [
        _by_day(workspaces.where(F.col("workspace_id").isNotNull()), "snapshot_date")
        .groupBy("client", "day").agg(F.countDistinct("workspace_id").alias("workspaces")),
        _by_day(content, "snapshot_date").groupBy("client", "day")
        .agg(F.countDistinct("objectType", "objectID").alias("objects")),
        _by_day(user_access, "snapshot_date").groupBy("client", "day").agg(F.count(F.lit(1)).alias("grants")),
        _by_day(users, "snapshot_date").groupBy("client", "day").agg(F.countDistinct("graphId").alias("users")),
        _by_day(views, "activity_date").groupBy("client", "day")
        .agg(F.count(F.lit(1)).alias("views"), F.countDistinct(user_key("UserId")).alias("viewers")),
    ]
    out = days
    for part in parts:
        out = out.join(part, ["client", "day"], "left")
    counts = ["workspaces", "objects", "grants", "users", "views", "viewers"]
    return out.select("client", "day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def unused_reports(content: DataFrame, scan_days: DataFrame, views: DataFrame,
                   look_back_days: int = 29) -> DataFrame:
    """Latest-snapshot reports with no views in the look-back window ending on that day."""
    latest = latest_day(scan_days)
    reports = (on_latest_day(content, latest).where(F.col("objectType") == "report")
               .groupBy("client", "snapshot_date", F.col("objectID").alias("report_id"))
               .agg(F.min("workspaceID").alias("workspace_id")))
    view_days = views.select("client", F.col("ReportId").alias("report_id"), "activity_date").distinct()
    recent = F.col("activity_date").between(F.date_sub("snapshot_date", look_back_days - 1), F.col("snapshot_date"))
    return (reports.join(view_days, ["client", "report_id"], "left")
            .groupBy("client", "report_id", "workspace_id")
            .agg(F.max("activity_date").alias("last_view_date"), F.count_if(recent).alias("recent"))
            .where(F.col("recent") == 0).drop("recent"))


def principal_logins(directory: DataFrame, users: DataFrame) -> DataFrame:
    """(client, graph_id, login, from_directory): lower-cased names a principal signs in with."""
    from_dir = (directory.where(F.col("userPrincipalName").isNotNull())
                .select("client", F.col("id").alias("graph_id"),
                        user_key("userPrincipalName").alias("login"), F.lit(True).alias("from_directory")))
    from_scan = (users.where(F.col("emailAddress").isNotNull() & (F.col("emailAddress") != ""))
                 .select("client", F.col("graphId").alias("graph_id"),
                         user_key("emailAddress").alias("login"), F.lit(False).alias("from_directory")))
    return from_dir.unionByName(from_scan).distinct()


def grants_without_use(user_access: DataFrame, scan_days: DataFrame, users: DataFrame,
                       directory: DataFrame, directory_days: DataFrame, views: DataFrame) -> DataFrame:
    """Report grants on the latest snapshot whose holder never viewed that report.

    A holder is matched to views by the lower-cased principal name from the
    directory (its latest day) or the email recorded in the scan that day.
    """
    scan_latest = latest_day(scan_days)
    grants = (on_latest_day(user_access, scan_latest).where(F.col("objectType") == "report")
              .select("client", "snapshot_date", "userID", "objectID", "accessType"))
    dir_rows = on_latest_day(directory, latest_day(directory_days))
    scan_users = on_latest_day(users, scan_latest)
    logins = principal_logins(dir_rows, scan_users)
    viewed = (views.where(F.col("ReportId").isNotNull())
              .select("client", F.col("ReportId").alias("objectID"), user_key("UserId").alias("login"))
              .distinct())
    grant_logins = grants.join(logins.withColumnRenamed("graph_id", "userID"), ["client", "userID"], "left")
    used = (grant_logins.join(viewed, ["client", "objectID", "login"], "left_semi")
            .select("client", "userID", "objectID", "accessType").distinct())
    known = (logins.where("from_directory").select("client", F.col("graph_id").alias("userID"))
             .distinct().withColumn("known_user", F.lit(True)))
    unused = grants.select("client", "userID", "objectID", "accessType").distinct() \
        .join(used, ["client", "userID", "objectID", "accessType"], "left_anti")
    return (unused.join(known, ["client", "userID"], "left")
            .select("client", "userID", "objectID", "accessType",
                    F.coalesce("known_user", F.lit(False)).alias("known_user")))


def views_without_access(views: DataFrame, user_access: DataFrame, content: DataFrame, scan_days: DataFrame,
                         logins: DataFrame) -> DataFrame:
    """Report views by principals without a grant on the report or its workspace.

    The grants are those of the snapshot on the view's day, else the latest
    snapshot before it, else the first snapshot. Each distinct (tenant, day,
    viewer, report) is looked up once: its report, then the workspaces that hold
    the report, among the viewer's grants.
    """
    seen = (views.select("client", "activity_date", user_key("UserId").alias("user"), "ReportId").distinct())
    snapshots = scan_days.select("client", "snapshot_date").distinct()
    snapshot_of_day = (seen.select("client", "activity_date").distinct().join(snapshots, "client")
                       .groupBy("client", "activity_date")
                       .agg(F.max(F.when(F.col("snapshot_date") <= F.col("activity_date"),
                                         F.col("snapshot_date"))).alias("before"),
                            F.min("snapshot_date").alias("first"))
                       .select("client", "activity_date", F.coalesce("before", "first").alias("snapshot_date")))
    principals = logins.select("client", F.col("login").alias("user"), F.col("graph_id").alias("userID")).distinct()
    homes = (content.where(F.col("objectType") == "report")
             .select("client", "snapshot_date", F.col("objectID").alias("ReportId"), "workspaceID").distinct())
    reached_by = F.array(F.struct(F.lit("report").alias("type"), F.col("ReportId").alias("id")),
                         F.struct(F.lit("workspace").alias("type"), F.col("workspaceID").alias("id")))
    covered = (seen.join(snapshot_of_day, ["client", "activity_date"])
               .join(homes, ["client", "snapshot_date", "ReportId"])
               .join(principals, ["client", "user"])
               .withColumn("object", F.explode(reached_by))
               .select("client", "activity_date", "user", "ReportId", "snapshot_date", "userID",
                       F.col("object.type").alias("objectType"), F.col("object.id").alias("objectID"))
               .join(user_access, ["client", "snapshot_date", "userID", "objectType", "objectID"], "left_semi")
               .select("client", "activity_date", "user", "ReportId").distinct())
    known = principals.where(F.col("userID").isNotNull()).select("client", "user").distinct().withColumn("known", F.lit(True))
    return (views.select("client", "activity_date", "Id", user_key("UserId").alias("user"), "ReportId")
            .join(covered, ["client", "activity_date", "user", "ReportId"], "left_anti")
            .join(known, ["client", "user"], "left")
            .select("client", "activity_date", "Id", "user", "ReportId", F.coalesce("known", F.lit(False)).alias("mapped")))


def department_adoption(people: DataFrame, views: DataFrame) -> DataFrame:
    """People, viewers and report views of each department.

    ``people`` are directory users of one day for each tenant. A person may be
    listed under several departments and names; each view counts once for each
    department. People and names are counted side by side in one grouping.
    """
    per_login = (views.groupBy("client", user_key("UserId").alias("login")).agg(F.count(F.lit(1)).alias("views"))
                 .where(F.col("login").isNotNull()))
    listed = (people.where(F.col("id").isNotNull())
              .select("client", "department", "id", user_key("userPrincipalName").alias("login")).distinct()
              .join(per_login, ["client", "login"], "left"))
    counted = F.array(F.struct(F.lit(True).alias("person"), F.col("id").alias("name")),
                      F.struct(F.lit(False).alias("person"), F.col("login").alias("name")))
    once = (listed.select("client", "department", "views", F.explode(counted).alias("c"))
            .groupBy("client", "department", "c").agg(F.max("views").alias("views")))
    totals = (once.groupBy("client", "department")
              .agg(F.count_if(F.col("c.person")).alias("people"),
                   F.count_if(F.col("c.person") & (F.col("views") > 0)).alias("viewers"),
                   F.coalesce(F.sum(F.when(~F.col("c.person"), F.col("views"))), F.lit(0)).cast("bigint").alias("views")))
    return totals.withColumn("viewer_share", F.col("viewers") / F.col("people"))


def scan_coverage(listed: DataFrame, scanned: DataFrame) -> DataFrame:
    """Listed workspaces that no scan returned that day.

    ``day_scanned`` is false where the tenant's scans of the day returned no
    workspace at all. Listings and scans meet in one grouping by workspace; the
    tenant-day's distinct workspace ids are then passed over once more in a window.
    """
    both = (listed.where(F.col("id").isNotNull())
            .select("client", "snapshot_date", F.col("id").alias("workspace_id"), "state", F.lit(False).alias("scanned"))
            .unionByName(scanned.where(F.col("workspace_id").isNotNull())
                         .select("client", "snapshot_date", "workspace_id", F.lit(None).cast("string").alias("state"),
                                 F.lit(True).alias("scanned"))))
    per_workspace = (both.groupBy("client", "snapshot_date", "workspace_id")
                     .agg(F.min("state").alias("state"), F.bool_or("scanned").alias("scanned")))
    any_scanned = F.bool_or("scanned").over(Window.partitionBy("client", "snapshot_date"))
    return (per_workspace.withColumn("day_scanned", any_scanned).where(~F.col("scanned"))
            .select("client", "snapshot_date", "workspace_id", "state", "day_scanned"))


def licence_cost_allocation(licence_counts: DataFrame, prices: DataFrame) -> DataFrame:
    """Monthly cost of the licences held, in each currency with a price list in force.

    An entry is in force from its first day of validity until the product's next
    entry in that currency; its latest landing counts. Licences without any entry
    keep one row without currency.
    """
    entries = (prices.groupBy("skuPartNumber", "currency", "valid_from")
               .agg(F.max_by(F.struct("monthly_price"), F.struct("landed_at", "monthly_price")).alias("entry")))
    in_order = Window.partitionBy("skuPartNumber", "currency").orderBy("valid_from")
    ranges = entries.select(F.col("skuPartNumber").alias("sku_part_number"), "currency", "valid_from",
                            F.lead("valid_from").over(in_order).alias("valid_until"), "entry.monthly_price")
    held, price = licence_counts.alias("l"), ranges.alias("p")
    in_force = ((F.col("l.sku_part_number") == F.col("p.sku_part_number")) & (F.col("p.valid_from") <= F.col("l.snapshot_date"))
                & (F.col("p.valid_until").isNull() | (F.col("l.snapshot_date") < F.col("p.valid_until"))))
    return held.join(price, in_force, "left").select(
        "l.client", "l.snapshot_date", "l.sku_part_number", "p.currency", "l.users", "p.monthly_price",
        (F.col("l.users") * F.col("p.monthly_price")).cast("decimal(38,6)").alias("monthly_cost"))


def capacity_moves(listings: DataFrame) -> DataFrame:
    """Workspaces that moved between dedicated capacities, with the days on both sides.

    Days on which a workspace is not listed or has no capacity neither make nor hide a move.
    """
    daily = (listings.where(F.col("id").isNotNull() & F.col("capacityId").isNotNull())
             .groupBy("client", F.col("id").alias("workspace_id"), "snapshot_date")
             .agg(F.max(F.struct("page_no", "capacityId"))["capacityId"].alias("to_capacity")))
    in_order = Window.partitionBy("client", "workspace_id").orderBy("snapshot_date")
    return (daily.withColumn("from_capacity", F.lag("to_capacity").over(in_order))
            .withColumn("last_day_before", F.lag("snapshot_date").over(in_order))
            .where(F.col("from_capacity") != F.col("to_capacity"))
            .select("client", "workspace_id", "from_capacity", "to_capacity", "last_day_before",
                    F.col("snapshot_date").alias("first_day_after")))
