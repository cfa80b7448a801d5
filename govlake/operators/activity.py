"""Report-activity analytics over landed activity events.

Two event views feed everything here:

* ``report_views``: the silver views of each tenant-day. A file landed more
  than once counts only in its latest landing; only ``ViewReport`` events
  whose creation time falls in the file's UTC day are kept. Identical rows in
  a file are kept (each is a view).
* ``distinct_events``: one row per (client, Id) over all landings and
  activities, the earliest landing winning, as the gold activity fact holds.

Skew: one service identity can produce a large share of all events, so no
step here partitions raw events by user. Per-user work first collapses
events to per-minute or per-day rows, whose count is bounded by the time span
rather than by the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from govlake.functions.scalars import parse_day_key, user_key, utc_instant

VIEW_COLUMNS = ["client", "activity_date", "Id", "creation_ts", "CreationTime", "Activity",
                "Operation", "UserId", "UserKey", "ReportId", "ReportName", "WorkspaceId",
                "DatasetId", "ConsumptionMethod", "IsSuccess"]

GOLD_EVENT_COLUMNS = ["client", "Id", "activity_date", "CreationTime", "Activity", "UserId",
                      "ReportId", "WorkspaceId", "IsSuccess"]


def report_views(events: DataFrame) -> DataFrame:
    """Silver report views: latest landing, ``ViewReport``, creation time inside the file's UTC day."""
    views = (events.where(F.col("Activity") == "ViewReport")
             .withColumn("creation_ts", utc_instant("CreationTime")))
    views = latest_landing_of(views, events)
    return (views.where(F.col("creation_ts").isNotNull()
                        & (F.to_date("creation_ts") == F.col("activity_date")))
            .select(*VIEW_COLUMNS))


def latest_landing_of(rows: DataFrame, events: DataFrame) -> DataFrame:
    """Filter ``rows`` (a subset of ``events``) to their file's latest landing in ``events``.

    The latest ``landed_at`` per (client, file_name) is an aggregate over key
    columns only. That list has one row for each tenant and day, however many events
    these have, and goes to all tasks, so that events are never shuffled for it.
    """
    latest = events.groupBy("client", "file_name").agg(F.max("landed_at").alias("landed_at"))
    return rows.join(F.broadcast(latest), ["client", "file_name", "landed_at"], "left_semi")


def distinct_events(events: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per (client, Id), from its earliest landing; null Ids dropped.

    Output: the gold activity columns, ``first_landed_at`` and any ``extra``
    event columns. Landings of one event normally agree on every column;
    should two rows of the earliest landing differ, the smallest values win
    (nulls first), so the choice never depends on file order. The ``min``
    aggregate combines map-side, collapsing repeated landings before the
    shuffle.
    """
    cols = [c for c in GOLD_EVENT_COLUMNS if c not in ("client", "Id")] + list(extra or [])
    picked = (events.where(F.col("Id").isNotNull())
              .groupBy("client", "Id")
              .agg(F.min(F.struct(F.col("landed_at").alias("first_landed_at"), *cols)).alias("e")))
    return picked.select("client", "Id", *[F.col(f"e.{c}").alias(c) for c in cols], "e.first_landed_at")


def timed_events(events: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct events with a readable creation time: adds ``creation_ts``, ``user`` and ``day``."""
    return (distinct_events(events, extra)
            .withColumn("creation_ts", utc_instant("CreationTime"))
            .where(F.col("creation_ts").isNotNull())
            .withColumn("user", user_key("UserId"))
            .withColumn("day", F.to_date("creation_ts")))


def report_views_daily(views: DataFrame) -> DataFrame:
    """Views and distinct viewers per report and day."""
    return (views.groupBy("client", "activity_date", "ReportId")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.countDistinct(user_key("UserId")).alias("viewers")))


def approx_daily_viewers(views: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Distinct viewers per report and day from a HyperLogLog++ sketch of fixed size per group."""
    return (views.groupBy("client", "activity_date", "ReportId")
            .agg(F.approx_count_distinct(user_key("UserId"), relative_sd).alias("approx_viewers")))


def top_reports(views: DataFrame, k: int = 10) -> DataFrame:
    """Each tenant's ``k`` most viewed reports; ties by report id.

    The rank filter lets Spark cut each partition to its local top ``k``
    before the per-tenant exchange.
    """
    per_report = (views.where(F.col("ReportId").isNotNull())
                  .groupBy("client", "ReportId")
                  .agg(F.count(F.lit(1)).alias("views"),
                       F.countDistinct(user_key("UserId")).alias("viewers"),
                       F.min("ReportName").alias("report_name")))
    w = Window.partitionBy("client").orderBy(F.desc("views"), F.asc("ReportId"))
    return (per_report.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("client", "rank", "ReportId", "views", "viewers", "report_name"))


def consumption_method_share(views: DataFrame) -> DataFrame:
    """Share of each month's views per consumption method (null is its own method)."""
    counts = (views.withColumn("month", F.trunc("activity_date", "month"))
              .groupBy("client", "month", "ConsumptionMethod")
              .agg(F.count(F.lit(1)).alias("views")))
    total = F.sum("views").over(Window.partitionBy("client", "month"))
    return counts.withColumn("share", F.col("views") / total)


def daily_active_users(timed: DataFrame) -> DataFrame:
    """Distinct active users and events per tenant and UTC day."""
    return (timed.groupBy("client", "day")
            .agg(F.countDistinct("user").alias("active_users"),
                 F.count(F.lit(1)).alias("events")))


def rolling_active_users(timed: DataFrame, window_days: int = 28) -> DataFrame:
    """Distinct users active in the trailing ``window_days`` days, for every day of each tenant's span.

    Each user's active days become intervals during which the user counts
    (from an active day until ``window_days - 1`` days later or the day
    before their next active day, whichever comes first), so every
    (user, covered day) is emitted exactly once and a plain count suffices.
    Days after the tenant's span drop out when the counts meet the calendar.
    """
    user_days = timed.where(F.col("user").isNotNull()).select("client", "user", "day").distinct()
    span = timed.groupBy("client").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    nxt = F.lead("day").over(Window.partitionBy("client", "user").orderBy("day"))
    until = F.least(F.date_add("day", window_days - 1), F.date_sub(nxt, 1))
    covered = (user_days.withColumn("until", until)
               .select("client", F.explode(F.sequence("day", "until")).alias("day")))
    counts = covered.groupBy("client", "day").agg(F.count(F.lit(1)).alias("active_28d"))
    calendar = span.select("client", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return (calendar.join(counts, ["client", "day"], "left")
            .select("client", "day", F.coalesce("active_28d", F.lit(0)).cast("bigint").alias("active_28d")))


def user_last_activity(timed: DataFrame) -> DataFrame:
    """Per user: first and last event time, events, views and active days."""
    return (timed.where(F.col("user").isNotNull())
            .groupBy("client", "user")
            .agg(F.min("creation_ts").alias("first_ts"), F.max("creation_ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("Activity") == "ViewReport").alias("views"),
                 F.countDistinct("day").alias("active_days")))


def viewing_sessions(timed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each user's events, split where the gap exceeds ``gap_minutes``.

    Events of one user within one minute always share a session, so they are
    first collapsed to per-minute rows (first/last time, count); the
    per-user ordering then runs over at most one row per active minute.
    Distinct reports per session come from (minute, report) pairs joined to
    the session of their minute.
    """
    gap = gap_minutes * 60
    ev = (timed.where(F.col("user").isNotNull())
          .withColumn("minute", F.date_trunc("minute", "creation_ts")))
    minutes = (ev.groupBy("client", "user", "minute")
               .agg(F.min("creation_ts").alias("first_ts"), F.max("creation_ts").alias("last_ts"),
                    F.count(F.lit(1)).alias("events")))
    w = Window.partitionBy("client", "user").orderBy("minute")
    previous_end = F.lag("last_ts").over(w)
    starts = (previous_end.isNull()
              | ((F.unix_micros("first_ts") - F.unix_micros(previous_end)) > F.lit(gap * 1_000_000)))
    sessions = (minutes.withColumn("is_start", starts.cast("int"))
                .withColumn("session_no", F.sum("is_start").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    per_session = (sessions.groupBy("client", "user", "session_no")
                   .agg(F.min("first_ts").alias("session_start"), F.max("last_ts").alias("last_ts"),
                        F.sum("events").alias("events")))
    report_minutes = (ev.where(F.col("ReportId").isNotNull())
                      .select("client", "user", "minute", "ReportId").distinct())
    reports = (report_minutes.join(sessions.select("client", "user", "minute", "session_no"),
                                   ["client", "user", "minute"])
               .groupBy("client", "user", "session_no")
               .agg(F.countDistinct("ReportId").alias("reports")))
    return (per_session.join(reports, ["client", "user", "session_no"], "left")
            .select("client", "user", "session_start",
                    (F.col("last_ts") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
                    F.col("events").cast("bigint").alias("events"),
                    F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports")))


def export_activity_by_user(timed: DataFrame) -> DataFrame:
    """Exports and shares of reports per user and day, for data-loss review."""
    kept = timed.where(F.col("Activity").isin("ExportReport", "ShareReport"))
    return (kept.groupBy("client", "user", "day")
            .agg(F.count_if(F.col("Activity") == "ExportReport").alias("exports"),
                 F.count_if(F.col("Activity") == "ShareReport").alias("shares"),
                 F.countDistinct("ReportId").alias("reports"),
                 F.count_if(~F.col("IsSuccess")).alias("failed")))


def late_activity_files(events: DataFrame) -> DataFrame:
    """Landings that came more than a day late or belong to a file landed more than once."""
    landings = (events.groupBy("client", "file_name", "activity_date", "landed_at")
                .agg(F.count(F.lit(1)).alias("events")))
    per_file = Window.partitionBy("client", "file_name")
    return (landings
            .withColumn("lag_days", F.datediff(F.to_date("landed_at"), F.col("activity_date")))
            .withColumn("landing_no", F.row_number().over(per_file.orderBy("landed_at")))
            .withColumn("file_landings", F.count(F.lit(1)).over(per_file))
            .where((F.col("lag_days") > 1) | (F.col("file_landings") > 1))
            .select("client", "file_name", "activity_date", "landed_at", "lag_days", "events",
                    F.col("landing_no").cast("int").alias("landing_no")))


def duplicate_event_audit(events: DataFrame) -> DataFrame:
    """Event ids occurring in more than one row, with how they repeat."""
    row = F.struct(*[c for c in events.columns if c != "landed_at"])
    return (events.where(F.col("Id").isNotNull())
            .groupBy("client", "Id")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.size(F.collect_set("landed_at")).cast("bigint").alias("landings"),
                 F.size(F.collect_set("file_name")).cast("bigint").alias("files"),
                 F.min(row).eqNullSafe(F.max(row)).alias("identical"))
            .where(F.col("occurrences") > 1))


def missing_activity_days(tenants: DataFrame, events: DataFrame, as_of: dt.date,
                          look_back_days: int = 29) -> DataFrame:
    """Tenant-days of the look-back window (today included) with no landed activity rows."""
    as_of_col = F.lit(as_of).cast("date")
    bi = (tenants.where((F.col("service") == "bi") & F.col("enabled"))
          .select("client").distinct())
    days = bi.select("client", F.explode(F.sequence(F.date_sub(as_of_col, look_back_days - 1),
                                                    as_of_col)).alias("missing_date"))
    present = events.select("client", F.col("activity_date").alias("missing_date")).distinct()
    return (days.join(present, ["client", "missing_date"], "left_anti")
            .select("client", "missing_date",
                    F.datediff(as_of_col, F.col("missing_date")).alias("days_back")))


# Landed file names: {client}_activities_{ddMMyyyy}, {id}_historical_costs, {id}_costs_{ddMMyyyy}.
ACTIVITY_FILE = r"^(.+)_activities_(\d{8})$"
HISTORICAL_COST_FILE = r"^(.+)_historical_costs$"
DAILY_COST_FILE = r"^(.+)_costs_(\d{8})$"


def _match(name: Column, pattern: str, group: int) -> Column:
    return F.when(name.rlike(pattern), F.regexp_extract(name, pattern, group))


def landed_file_inventory(activity_files: DataFrame, cost_files: DataFrame) -> DataFrame:
    """Landed files with tenant, entity, subscription and day parsed from their names.

    Inputs have file_name and landed_at; duplicates collapse in the first
    aggregation, so only one row per landing reaches the parser.
    """
    files = (activity_files.select("file_name", "landed_at", F.lit("activity").alias("source"))
             .unionByName(cost_files.select("file_name", "landed_at", F.lit("cost").alias("source"))))
    per_file = (files.groupBy("file_name", "source")
                .agg(F.min("landed_at").alias("first_landed_at"),
                     F.max("landed_at").alias("last_landed_at"),
                     F.countDistinct("landed_at").alias("landings")))
    name = F.col("file_name")
    is_activity = name.rlike(ACTIVITY_FILE)
    is_history = name.rlike(HISTORICAL_COST_FILE)
    is_daily = name.rlike(DAILY_COST_FILE) & ~is_history
    entity = (F.when(is_activity, F.lit("activities"))
              .when(is_history, F.lit("historical_costs"))
              .when(is_daily, F.lit("costs")))
    subscription = (F.when(is_history, F.regexp_extract(name, HISTORICAL_COST_FILE, 1))
                    .when(is_daily, F.regexp_extract(name, DAILY_COST_FILE, 1)))
    day_text = (F.when(is_activity, F.regexp_extract(name, ACTIVITY_FILE, 2))
                .when(is_daily, F.regexp_extract(name, DAILY_COST_FILE, 2)))
    return per_file.select(
        "file_name", "source",
        F.when(is_activity, F.regexp_extract(name, ACTIVITY_FILE, 1)).alias("client"),
        entity.alias("entity"), subscription.alias("subscription_id"),
        parse_day_key(day_text).alias("file_date"),
        "first_landed_at", "last_landed_at", "landings")


def activity_anomalies(timed: DataFrame, baseline_days: int = 28, min_history: int = 7, min_events: int = 5,
                       z_threshold: float = 3.0) -> DataFrame:
    """Flag user-days whose views or exports far exceed the user's own recent pattern.

    For each user, metric (views, exports) and day, the baseline is the mean
    and standard deviation over the previous ``baseline_days`` calendar days,
    or over the days since the user's first activity if these are fewer; days
    without events count as zero. A day is flagged when it has at
    least ``min_events`` events of the metric and lies more than
    ``z_threshold`` standard deviations above the mean (any count above a
    zero baseline qualifies). Only days at least ``min_history`` days after the
    user's first activity are judged: a new user has no pattern yet, while a
    known user's first export is judged against none so far.
    """
    metrics = F.array(
        F.struct(F.lit("views").alias("metric"), (F.col("Activity") == "ViewReport").alias("hit")),
        F.struct(F.lit("exports").alias("metric"), (F.col("Activity") == "ExportReport").alias("hit")))
    daily = (timed.where(F.col("user").isNotNull())
             .select("client", "user", "day", F.explode(metrics).alias("m"))
             .where(F.col("m.hit"))
             .groupBy("client", "user", F.col("m.metric").alias("metric"), "day")
             .agg(F.count(F.lit(1)).alias("events")))
    day_no = F.datediff(F.col("day"), F.lit(dt.date(1970, 1, 1)))
    w = (Window.partitionBy("client", "user", "metric").orderBy(day_no)
         .rangeBetween(-baseline_days, -1))
    known = timed.where(F.col("user").isNotNull()).groupBy("client", "user").agg(F.min("day").alias("first_day"))
    history = F.datediff("day", "first_day")
    n = F.greatest(F.least(F.lit(baseline_days), history), F.lit(1)).cast("double")
    scored = (daily.join(known, ["client", "user"])
              .withColumn("s1", F.coalesce(F.sum("events").over(w), F.lit(0)))
              .withColumn("s2", F.coalesce(F.sum(F.col("events") * F.col("events")).over(w), F.lit(0)))
              .withColumn("baseline_mean", F.col("s1") / n)
              .withColumn("baseline_std", F.sqrt(F.greatest(F.col("s2") / n - F.col("baseline_mean") ** 2,
                                                            F.lit(0.0))))
              .withColumn("z_score", F.when(F.col("baseline_std") > 0,
                                            (F.col("events") - F.col("baseline_mean")) / F.col("baseline_std"))))
    flagged = scored.where((history >= min_history)
                           & (F.col("events") >= min_events)
                           & (F.coalesce(F.col("z_score") > z_threshold,
                                         F.col("events") > F.col("baseline_mean"))))
    return flagged.select("client", "user", "day", "metric", F.col("events").cast("bigint").alias("events"),
                          "baseline_mean", "baseline_std", "z_score")
