"""Whether the lake is complete, fresh and shaped as before.

What to fetch next follows from the files that lie in the lake, not from what tables say.
Links between response pages show whether a listing was cut off. Load days show how old
each table is, and members of the scanned documents show what the services changed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlake.functions.scalars import day_key, json_array, json_members
from govlake.operators.access import consecutive_days
from govlake.operators.costs import containment_join

DAILY_BI_FILES = ("workspaces", "workspace_content", "datasources")
DAILY_DIRECTORY_FILES = ("users", "licensing")


def extract_plan(tenants: DataFrame, subscriptions: DataFrame, listed: DataFrame, as_of: dt.date,
                 look_back_days: int = 29, backfill_days: int = 365) -> DataFrame:
    """The files that a day's extracts have to fetch, and the days to ask for.

    ``listed`` has the column ``name`` of files in the lake. Listings are fetched every day, activity
    of each day of the look-back whose file is missing, and costs of the day before.
    A subscription without a historical file also gets a backfill. Names compare exactly.
    """
    day = F.lit(as_of).cast("date")
    names = listed.select("name").distinct()

    def of_service(service: str) -> DataFrame:
        return tenants.where((F.col("service") == service) & F.col("enabled")).select("client").distinct()

    def daily(service: str, entities: tuple[str, ...]) -> DataFrame:
        return of_service(service).select("client", F.explode(F.array(*map(F.lit, entities))).alias("entity"), day.alias("from_date"))

    look_back = F.explode(F.sequence(F.date_sub(day, look_back_days - 1), day))
    activities = of_service("bi").select("client", F.lit("activities").alias("entity"), look_back.alias("from_date"))
    by_tenant = reduce(DataFrame.unionByName, [daily("bi", DAILY_BI_FILES), daily("directory", DAILY_DIRECTORY_FILES), activities])
    by_tenant = by_tenant.select("client", F.concat_ws("_", "client", "entity", day_key("from_date")).alias("file_name"), "entity", "from_date", F.col("from_date").alias("to_date"))
    by_tenant = by_tenant.join(names, (F.col("entity") == "activities") & (F.col("file_name") == F.col("name")), "left_anti")

    subscriptions = subscriptions.where(F.col("subscription_id").isNotNull()).select("client", "subscription_id").distinct()
    held = containment_join(names.where(F.col("name").contains("historical")), "name", subscriptions.select("subscription_id").distinct(), "subscription_id")
    yesterday = F.date_sub(day, 1)

    def costs(rows: DataFrame, entity: str, suffix: Column, start: Column) -> DataFrame:
        return rows.select("client", F.concat("subscription_id", suffix).alias("file_name"), F.lit(entity).alias("entity"), start.alias("from_date"), yesterday.alias("to_date"))

    backfills = costs(subscriptions.join(held.select("subscription_id").distinct(), "subscription_id", "left_anti"),
                      "historical_costs", F.lit("_historical_costs"), F.date_sub(day, backfill_days))
    return by_tenant.unionByName(backfills).unionByName(costs(subscriptions, "costs", F.concat(F.lit("_costs_"), day_key(day)), yesterday))


def page_chain_faults(pages: DataFrame, listing: list[str]) -> DataFrame:
    """Pages whose link leads nowhere (``dead_link``), and pages that no chain of links reaches (``unreached``).

    ``pages`` has the columns ``listing``, which tell listings apart, page_no, token and link,
    the token of the next page or null. A listing starts at page 0. Pages reached so far and
    links of a double stride are joined in turns, so the number of rounds grows with the logarithm
    of the longest chain; a chain that runs in a circle ends the same way.
    """
    pages = pages.checkpoint()
    step = pages.select(*listing, F.col("token").alias("from"), F.col("link").alias("to")).where(F.col("to").isNotNull())
    tokens = pages.select(*listing, "token").distinct()
    dead = step.join(tokens.withColumnRenamed("token", "to"), [*listing, "to"], "left_anti").select(*listing, F.col("from").alias("token")).distinct()
    step = step.join(tokens.withColumnRenamed("token", "to"), [*listing, "to"]).select(*listing, "from", "to")
    reached = pages.where("page_no = 0").select(*listing, "token").distinct().checkpoint()
    before, count = 0, reached.count()
    while count > before:
        further = reached.withColumnRenamed("token", "from").join(step, [*listing, "from"]).select(*listing, F.col("to").alias("token"))
        reached = reached.unionByName(further).distinct().checkpoint()
        onward = step.select(*listing, F.col("to").alias("beyond"), F.col("from").alias("to"))
        step = step.join(onward, [*listing, "to"]).select(*listing, "from", F.col("beyond").alias("to")).checkpoint()
        before, count = count, reached.count()
    marked = dead.withColumn("fault", F.lit("dead_link")).unionByName(tokens.join(reached, [*listing, "token"], "left_anti").withColumn("fault", F.lit("unreached")))
    return pages.join(marked, [*listing, "token"]).select(*pages.columns, "fault")


def freshness(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, first and last load day of each tenant in each table, and the days that it lags behind the freshest tenant.

    Each table has the columns client and dwh_date.
    """
    spans = reduce(DataFrame.unionByName, [
        table.groupBy("client").agg(F.count(F.lit(1)).alias("rows"), F.min("dwh_date").alias("first_load"), F.max("dwh_date").alias("last_load"))
        .select(F.lit(name).alias("table_name"), "*") for name, table in tables.items()])
    freshest = spans.groupBy(F.col("table_name").alias("_table")).agg(F.max("last_load").alias("_latest"))
    return (spans.join(freshest, F.col("table_name") == F.col("_table"))
            .select("table_name", "client", "rows", "first_load", "last_load", F.datediff("_latest", "last_load").alias("days_behind")))


def _json_type(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
            .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object").otherwise("number"))


def schema_drift(workspaces: DataFrame, scan_days: DataFrame) -> DataFrame:
    """Members of scanned documents, with their JSON type, that are found on only one of two consecutive days.

    Documents are the workspaces (collection null) and the objects in each of their lists. Only their own
    members count. ``scan_days`` has client and snapshot_date of every scan; a day without
    documents lacks every member.
    """
    own = workspaces.select("client", "snapshot_date", F.lit(None).cast("string").alias("collection"), json_members("workspace").alias("members"))
    lists = workspaces.select("client", "snapshot_date", F.explode(json_members("workspace")).alias("collection", "value"))
    listed = (lists.select("client", "snapshot_date", "collection", F.explode(json_array("value")).alias("element"))
              .select("client", "snapshot_date", "collection", json_members("element").alias("members")))
    found = (own.unionByName(listed).select("client", "snapshot_date", "collection", F.explode("members").alias("member", "value"))
             .groupBy("client", "snapshot_date", "collection", "member", _json_type(F.col("value")).alias("json_type"))
             .agg(F.count(F.lit(1)).alias("documents"))).checkpoint()
    pairs = consecutive_days(scan_days)
    key = ["client", "collection", "member", "json_type"]

    def only_on(day: str, other: str, change: str) -> DataFrame:
        here = found.join(pairs.select("client", F.col(day).alias("snapshot_date"), F.col(other).alias("_other"), F.col("day").alias("_day")), ["client", "snapshot_date"])
        there = found.select(*[F.col(c).alias(f"_{c}") for c in key], F.col("snapshot_date").alias("_there"))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key] + [F.col("_other") == F.col("_there")]
        return here.join(there, same, "left_anti").select("client", F.col("_day").alias("snapshot_date"), *key[1:], F.lit(change).alias("change"), "documents")

    return only_on("day", "prev_day", "appeared").unionByName(only_on("prev_day", "day", "vanished"))
