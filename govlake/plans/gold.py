"""Jobs on the gold tables: the daily run for chosen tenants, object history, key checks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlake.operators import merge, monitoring
from govlake.operators.history import object_history, versions_on_days
from govlake.operators.scans import ScanModel
from govlake.plans import lake, streams
from govlake.session import prepare, run_folder
from govlake.sources.buckets import BucketedTable
from govlake.sources.lake import path_exists, read_parquet, replace_partitions
from govlake.sources.tables import Landed
from govlake.streaming.activities import activity_fact

GOLD_TABLES = ["dim_users", "dim_workspaces", "dim_reports", "dim_datasets", "fact_user_access", "fact_workspace_content"]
HISTORY_SCHEMA = ("collection string, object_id string, attributes map<string,string>, valid_from date, valid_to date, "
                  "is_current boolean, client string")
DIMENSION_OF = {"workspace": "dim_workspaces", "report": "dim_reports", "dataset": "dim_datasets"}


def run_lake_day(scan_results: DataFrame, workspace_pages: DataFrame, silver_root: str, gold_root: str,
                 day: dt.date, tenants: Sequence[str]) -> DataFrame:
    """Rebuild one day's silver tables of some tenants and load them into gold; returns the load audit.

    Only these partitions are read, replaced and loaded; all others stay as they are.
    """
    spark = scan_results.sparkSession
    requested = spark.createDataFrame([(tenant, day) for tenant in tenants], "client string, snapshot_date date")
    chosen = (F.col("snapshot_date") == F.lit(day)) & F.col("client").isin(list(tenants))
    lake.bronze_to_silver(scan_results.where(chosen), workspace_pages.where(chosen), silver_root, requested)
    return lake.silver_to_gold(lake.stored_silver(spark, silver_root, requested), gold_root)


def _rows_per_client(spark: SparkSession, gold_root: str, column: str) -> DataFrame:
    return merge.union_all([
        read_parquet(spark, f"{gold_root}/{table}").groupBy("client").agg(F.count(F.lit(1)).alias(column))
        .select(F.lit(table).alias("table_name"), "client", column) for table in GOLD_TABLES])


def lake_day_run(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2024, 1, 30),
                 tenants: Sequence[str] = ("t3", "t6", "t10")) -> DataFrame:
    """Gold rows of each tenant before and after the run of one day for some tenants.

    The lake first takes in every earlier day of all tenants.
    """
    landed = Landed(prepare(spark), data_dir)
    root = run_folder(spark, "lake")
    silver_root, gold_root = f"{root}/silver", f"{root}/gold"
    earlier = F.col("snapshot_date") < F.lit(day)
    scans, pages = landed.scan_results.where(earlier), landed.workspace_pages.where(earlier)
    lake.bronze_to_silver(scans, pages, silver_root)
    lake.silver_to_gold(lake.stored_silver(spark, silver_root), gold_root)
    before = _rows_per_client(spark, gold_root, "rows_before").checkpoint()
    run_lake_day(landed.scan_results, landed.workspace_pages, silver_root, gold_root, day, tenants)
    after = _rows_per_client(spark, gold_root, "rows_after")
    before = before.withColumnRenamed("client", "_client").withColumnRenamed("table_name", "_table")
    rows_before = F.coalesce("rows_before", F.lit(0)).cast("bigint")
    return (after.join(before, (F.col("table_name") == F.col("_table")) & F.col("client").eqNullSafe(F.col("_client")), "left")
            .select("table_name", "client", rows_before.alias("rows_before"),
                    (F.col("rows_after") - rows_before).alias("rows_added"), "rows_after"))


def load_object_history(scan_results: DataFrame, gold_root: str) -> DataFrame:
    """Bring the object history up to date with newly landed days; returns the whole history.

    Only the given days are parsed. They replace what the history says about them,
    so loading a day again changes nothing, and late days fall into place. Tenants
    without new days keep their partition of the table untouched.
    """
    spark = scan_results.sparkSession
    path, days_path = f"{gold_root}/object_history", f"{gold_root}/object_history_days"
    new_days = scan_results.select("client", "snapshot_date").distinct()
    versions = ScanModel(scan_results, drop_copies=False).object_dimensions().where(F.col("object_id").isNotNull())
    versions = versions.select("client", "collection", "object_id", "attributes", "snapshot_date")
    days = new_days
    if path_exists(spark, path):
        known = read_parquet(spark, days_path, "snapshot_date date, client string").join(new_days.select("client").distinct(), "client", "left_semi")
        kept_days = known.join(new_days, ["client", "snapshot_date"], "left_anti").distinct()
        days = kept_days.unionByName(new_days)
        versions = versions.unionByName(versions_on_days(read_parquet(spark, path, HISTORY_SCHEMA), kept_days))
    history = object_history(versions, days).checkpoint()
    days = days.checkpoint()
    tenants = new_days.select("client").distinct()
    replace_partitions(history, path, ["client"], tenants)
    replace_partitions(days, days_path, ["client"], tenants)
    return read_parquet(spark, path, HISTORY_SCHEMA)


def object_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each object's attributes with the days it was valid."""
    landed = Landed(prepare(spark), data_dir)
    return load_object_history(landed.scan_results, run_folder(spark, "gold")).select(
        "client", "collection", "object_id", "attributes", "valid_from", "valid_to", "is_current")


def orphan_keys(gold: dict[str, DataFrame], activities: DataFrame) -> DataFrame:
    """Fact keys without a row in the dimension they point to, and the fact rows holding them."""
    def held(table: str, rows: DataFrame, column: str, dimension) -> DataFrame:
        return rows.select("client", F.lit(table).alias("fact_table"), F.lit(column).alias("fact_column"),
                           dimension.alias("dimension"), F.col(column).alias("key_value"))

    by_type = F.create_map(*[F.lit(x) for pair in DIMENSION_OF.items() for x in pair])
    typed = F.try_element_at(by_type, F.col("objectType"))
    facts = [
        held("fact_user_access", gold["fact_user_access"], "userID", F.lit("dim_users")),
        held("fact_user_access", gold["fact_user_access"], "objectID", typed),
        held("fact_workspace_content", gold["fact_workspace_content"], "objectID", typed),
        held("fact_workspace_content", gold["fact_workspace_content"], "workspaceID", F.lit("dim_workspaces")),
        held("fact_activities", activities, "WorkspaceId", F.lit("dim_workspaces")),
        held("fact_activities", activities, "ReportId", F.lit("dim_reports")),
    ]
    keys = {"dim_users": "graphId", "dim_workspaces": "id", "dim_reports": "object_id", "dim_datasets": "object_id"}
    dimensions = [gold[name].select("client", F.lit(name).alias("dimension"), F.col(key).alias("key_value"))
                  for name, key in keys.items()]
    per_key = (merge.union_all(facts).where(F.col("dimension").isNotNull() & F.col("key_value").isNotNull())
               .groupBy("client", "fact_table", "fact_column", "dimension", "key_value")
               .agg(F.count(F.lit(1)).alias("fact_rows")))
    return per_key.join(merge.union_all(dimensions), ["client", "dimension", "key_value"], "left_anti").select(
        "client", "fact_table", "fact_column", "dimension", "key_value", "fact_rows")


def star_schema_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the gold facts that no dimension holds, after loading everything landed."""
    landed = Landed(prepare(spark), data_dir)
    root = lake.load_gold(landed, run_folder(spark, "lake"))
    gold = {table: read_parquet(spark, f"{root}/{table}") for table in GOLD_TABLES}
    return orphan_keys(gold, streams.incremental_activities(spark, data_dir))


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows each tenant has in each gold table, and when they were loaded, read back from the stored tables."""
    landed = Landed(prepare(spark), data_dir)
    root = run_folder(spark, "lake")
    gold = lake.load_gold(landed, root)
    tables = {table: read_parquet(spark, f"{gold}/{table}") for table in GOLD_TABLES}
    tables["fact_activities"] = activity_fact(spark, streams.load_activity_fact(spark, data_dir, root)).read()
    tables["fact_cloud_spend"] = lake.load_cost_history(landed.cost_responses, f"{gold}/fact_cloud_spend")
    return monitoring.freshness(tables)


#: Number column and id of the dimensions that the published activity fact points to.
PUBLISHED_KEYS = {"dim_users": ("user_key", "graphId"), "dim_workspaces": ("workspace_key", "id"), "dim_reports": ("report_key", "object_id")}


def number_rows(rows: DataFrame, column: str, after: int) -> DataFrame:
    """``rows`` numbered without gaps from ``after + 1`` on, in no particular order.

    Every task numbers its own rows; only the tasks' row counts reach the driver.
    """
    task, place = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    placed = rows.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    starts, total = [], after + 1
    for number, count in sorted(placed.groupBy(task.alias("task")).count().collect()):
        starts.append((number, total))
        total += count
    offsets = rows.sparkSession.createDataFrame(starts, "_task bigint, _start bigint")
    return placed.join(offsets, task == F.col("_task")).withColumn(column, F.col("_start") + place).drop("_place", "_task", "_start")


def publish_dimension(dimension: DataFrame, path: str, column: str, keys: list[str]) -> DataFrame:
    """Add new rows of a gold dimension to its published form, each with a number of its own in ``column``.

    Rows keep the number they were given first. The row with number 0 stands for unknown members.
    """
    spark = dimension.sparkSession
    schema = dimension.withColumn(column, F.lit(0).cast("bigint")).schema
    table = BucketedTable(spark, path, schema, keys)
    last = table.read().agg(F.max(column)).first()[0]
    if last is None:
        last = 0
        table.append(spark.range(1).select(F.col("id").alias(column)))
    known = table.read().where(F.col(column) > 0)
    table.append(number_rows(merge.unseen_rows(dimension, known, keys), column, last))
    return table.read()


def publish_activities(events: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """The activity fact with the numbers of its report, workspace and user, and its day as a number.

    Ids compare exactly within a tenant. A user is found by email address in any case; of several
    the smallest graphId counts. What no dimension holds has number 0.
    """
    for name, source in (("dim_workspaces", "WorkspaceId"), ("dim_reports", "ReportId")):
        column, key = PUBLISHED_KEYS[name]
        known = dimensions[name].where(F.col(column) > 0).select("client", F.col(key).alias(source), column)
        events = events.join(known, ["client", source], "left")
    users = dimensions["dim_users"].where((F.col("user_key") > 0) & (F.col("emailAddress") != ""))
    users = (users.groupBy("client", F.lower("emailAddress").alias("_login"))
             .agg(F.min(F.struct("graphId", "user_key")).alias("_user")).select("client", "_login", "_user.*"))
    events = events.withColumn("_login", F.lower("UserId")).join(users, ["client", "_login"], "left")
    return events.select("client", "Id", F.date_format("activity_date", "yyyyMMdd").cast("int").alias("date_key"), "graphId", "ReportId", "WorkspaceId",
                         *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("user_key", "report_key", "workspace_key")])


def publish_star_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold for tools that relate tables by one number; returns the published activity fact."""
    landed = Landed(prepare(spark), data_dir)
    root = run_folder(spark, "lake")
    gold = lake.load_gold(landed, root)
    dimensions = {
        name: publish_dimension(read_parquet(spark, f"{gold}/{name}"), f"{root}/published/{name}", column, ["client", key])
        for name, (column, key) in PUBLISHED_KEYS.items()}
    events = activity_fact(spark, streams.load_activity_fact(spark, data_dir, root)).read()
    publish_activities(events, dimensions).write.parquet(f"{root}/published/fact_activities")
    return read_parquet(spark, f"{root}/published/fact_activities")
