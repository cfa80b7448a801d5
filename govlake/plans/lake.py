"""Jobs that write the lake: bronze to silver, silver to gold, and the spend fact.

Silver tables are Parquet partitioned by ``client`` and day; a run replaces
exactly the partitions it was asked for. Gold tables are insert-only: each
load appends only keys gold has not seen (read through gold's key columns),
so reruns add nothing and gold is never rewritten. The spend fact is the one
gold table whose rows change (a newer cost response restates a day); it is
partitioned by usage month and only months holding changed keys are
replaced, from a checkpointed result so that no input is overwritten while it
is read.

The ``(spark, data_dir)`` functions at the end run a job into a new folder
under the session's checkpoint root and return what it wrote.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from govlake.operators import activity as A
from govlake.operators import costs as C
from govlake.operators import merge, pages, scans
from govlake.session import prepare, run_folder, side_by_side
from govlake.sources.buckets import BucketedTable
from govlake.sources.lake import (
    escape_partition_value,
    partition_counts,
    path_exists,
    read_parquet,
    read_partitions,
    replace_partitions,
)
from govlake.sources.tables import Landed

log = logging.getLogger(__name__)

DAY_PARTITIONS = ["client", "snapshot_date"]
ACTIVITY_PARTITIONS = ["client", "activity_date"]
# Days of the sample merge: the grants of the batch day merge into those of the days before it.
DEFAULT_BATCH_DAY = dt.date(2024, 1, 30)
DEFAULT_FIRST_TARGET_DAY = dt.date(2024, 1, 27)
FIXED_SILVER_TABLES = ["workspaces", "users", "user_access", "workspace_content", "datasources", "rejects"]


def _write_silver(df: DataFrame, path: str, requested: DataFrame, partitions=DAY_PARTITIONS) -> StructType:
    """Replace the requested partitions, each row stamped with its load day ``dwh_date``; returns the schema without the stamp."""
    replace_partitions(df.withColumn("dwh_date", F.col(partitions[1])), path, partitions, requested)
    return df.schema


def load_workspace_pages(pages_df: DataFrame, silver_root: str) -> DataFrame:
    """Write silver ``workspaces`` for every landed tenant-day; returns the rows written."""
    rows = pages.workspace_rows(pages_df)
    requested = pages_df.select(*DAY_PARTITIONS).distinct()
    schema = _write_silver(rows, f"{silver_root}/workspaces", requested)
    return read_partitions(pages_df.sparkSession, f"{silver_root}/workspaces", schema, requested, DAY_PARTITIONS)


def load_directory_pages(pages_df: DataFrame, silver_root: str) -> DataFrame:
    """Write silver ``directory_users`` for every landed tenant-day; returns the rows written."""
    rows = pages.directory_users(pages_df)
    requested = pages_df.select(*DAY_PARTITIONS).distinct()
    path = f"{silver_root}/directory_users"
    schema = _write_silver(rows, path, requested)
    return read_partitions(pages_df.sparkSession, path, schema, requested, DAY_PARTITIONS)


def load_license_responses(responses: DataFrame, silver_root: str) -> DataFrame:
    """Write silver ``user_licenses`` for every landed tenant-day; returns the rows written."""
    rows = pages.user_licenses(responses)
    requested = responses.select(*DAY_PARTITIONS).distinct()
    path = f"{silver_root}/user_licenses"
    schema = _write_silver(rows, path, requested)
    return read_partitions(responses.sparkSession, path, schema, requested, DAY_PARTITIONS)


def load_activity_days(events: DataFrame, silver_root: str) -> DataFrame:
    """Write silver ``activities`` (report views) per tenant and activity day.

    Every tenant-day with a landed file is replaced wholly, so a file landed
    again replaces the views of its earlier landing.
    """
    views = A.report_views(events)
    requested = events.select(*ACTIVITY_PARTITIONS).distinct()
    path = f"{silver_root}/activities"
    schema = _write_silver(views, path, requested, ACTIVITY_PARTITIONS)
    return read_partitions(events.sparkSession, path, schema, requested, ACTIVITY_PARTITIONS)


COLUMN_MAP_SCHEMA = "collection string, attribute string, column_name string"


def _column_names(names: list[str], known: dict[str, str]) -> dict[str, str]:
    """Attribute name -> column name: ``known`` ones stay, others get a free one.

    Column names are unique without regard to case and free of characters Parquet rejects.
    """
    out = dict(known)
    taken = {"client", "snapshot_date", "object_type", "object_id", *(c.lower() for c in known.values())}
    for name in sorted(set(names) - set(known)):
        base = "".join(ch if ch.isalnum() or ch == "_" else "_" for ch in name) or "attr"
        candidate, n = base, 2
        while candidate.lower() in taken:
            candidate, n = f"{base}_{n}", n + 1
        taken.add(candidate.lower())
        out[name] = candidate
    return out


def _object_columns(spark: SparkSession, silver_root: str) -> dict[str, dict[str, str]]:
    """The column of each attribute, for each collection stored so far."""
    path, known = f"{silver_root}/object_columns", {}
    if path_exists(spark, path):
        for r in read_parquet(spark, path, COLUMN_MAP_SCHEMA).collect():
            known.setdefault(r["collection"], {}).update({r["attribute"]: r["column_name"]} if r["attribute"] is not None else {})
    return known


def object_tables(dimensions: DataFrame, silver_root: str) -> dict[str, DataFrame]:
    """One wide table per collection name whose columns are the union of its attribute names.

    Which column holds an attribute is kept in the table ``object_columns`` of
    ``silver_root``, to which new attributes are added, so a column's meaning never
    depends on what else a run reads. Collections known from earlier runs appear
    also when they have no rows now. Only names reach the driver.
    """
    spark, path = dimensions.sparkSession, f"{silver_root}/object_columns"
    known = _object_columns(spark, silver_root)
    found: dict[str, list[str]] = {}
    for r in dimensions.select("collection", F.explode_outer(F.map_keys("attributes")).alias("k")).distinct().collect():
        found.setdefault(r["collection"], []).extend([r["k"]] if r["k"] is not None else [])
    tables, added = {}, []
    for collection in sorted(known.keys() | found.keys()):
        before = known.get(collection, {})
        names = _column_names(found.get(collection, []), before)
        added += [(collection, k, v) for k, v in names.items() if k not in before]
        if collection not in known:
            added.append((collection, None, None))
        rows = dimensions.where(F.col("collection") == collection)
        tables[collection] = rows.select(
            "client", "snapshot_date", "object_type", "object_id",
            *[F.try_element_at("attributes", F.lit(k)).alias(v) for k, v in names.items()])
    if added:
        spark.createDataFrame(added, COLUMN_MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return tables


def store_scans(scan_results: DataFrame, path: str, requested: DataFrame | None = None) -> DataFrame:
    """Parse each landed scan once and keep it as a variant, by tenant and day; returns the stored rows.

    Whatever reads the result selects from binary documents and never parses text again.
    """
    if requested is None:
        requested = scan_results.select(*DAY_PARTITIONS).distinct()
    parsed = scans.parse_scans(scan_results)
    replace_partitions(parsed, path, DAY_PARTITIONS, requested)
    return read_partitions(scan_results.sparkSession, path, parsed.schema, requested, DAY_PARTITIONS)


def bronze_to_silver(scan_results: DataFrame, workspace_pages: DataFrame, silver_root: str,
                     requested: DataFrame | None = None) -> DataFrame:
    """Write every silver table for each requested tenant-day and report the rows written.

    Without ``requested``, these are all tenant-days of the given rows. Each scan is parsed
    once, into the table ``scans``, from which the others are made side by side.
    Fixed tables report every requested tenant-day, with 0 when empty;
    collection tables report only non-empty tenant-days.
    """
    spark = scan_results.sparkSession
    if requested is None:
        requested = (scan_results.select(*DAY_PARTITIONS)
                     .unionByName(workspace_pages.select(*DAY_PARTITIONS)).distinct())
    requested = requested.checkpoint()
    model = scans.ScanModel(store_scans(scan_results, f"{silver_root}/scans", requested))
    fixed = {
        "workspaces": pages.workspace_rows(workspace_pages),
        "users": model.silver_users(),
        "user_access": model.user_access(),
        "workspace_content": model.workspace_content(),
        "datasources": model.datasources(),
        "rejects": model.rejects(),
    }

    def write(name: str, df: DataFrame, folder: str, empty: bool) -> DataFrame:
        schema = _write_silver(df, f"{silver_root}/{folder}", requested)
        counts = partition_counts(spark, f"{silver_root}/{folder}", schema, requested, DAY_PARTITIONS)
        return counts.where(F.lit(empty) | (F.col("rows_written") > 0)).withColumn("table_name", F.lit(name))

    def write_objects() -> DataFrame:
        tables = object_tables(model.object_dimensions().checkpoint(), silver_root)
        return written([lambda c=collection, df=df: write(c, df, f"objects/{escape_partition_value(c)}", False) for collection, df in tables.items()])

    def written(jobs: list) -> DataFrame | None:
        reports = side_by_side(spark, jobs)
        for failed in (r for r in reports if isinstance(r, Exception)):
            raise failed
        reports = [r for r in reports if r is not None]
        return merge.union_all(reports) if reports else None

    jobs = [write_objects, *[lambda n=name, df=df: write(n, df, n, True) for name, df in fixed.items()]]
    return written(jobs).select("client", "snapshot_date", "table_name", "rows_written").checkpoint()


SILVER_SCHEMAS = {
    "users": "graphId string, emailAddress string, displayName string, client string, snapshot_date date",
    "workspaces": ("page_no int, id string, name string, type string, state string, capacityId string, description string, "
                   "isReadOnly boolean, isOnDedicatedCapacity boolean, client string, snapshot_date date"),
    "user_access": "userID string, objectID string, accessType string, objectType string, client string, snapshot_date date",
    "workspace_content": "workspaceID string, objectID string, objectType string, client string, snapshot_date date",
}
# Key columns of the gold tables.
GOLD_KEYS = {
    "dim_users": ["client", "graphId"],
    "dim_workspaces": ["client", "id"],
    "dim_reports": ["client", "object_id"],
    "dim_datasets": ["client", "object_id"],
    "fact_user_access": ["client", "userID", "objectID", "accessType", "objectType"],
    "fact_workspace_content": ["client", "workspaceID", "objectID", "objectType"],
}


def _gold_order(table: str) -> list[Column]:
    """What chooses the row added when one day holds several for a new key."""
    if table == "dim_users":
        return [F.col("emailAddress").asc_nulls_first(), F.col("displayName").asc_nulls_first()]
    if table == "dim_workspaces":
        return [F.col("page_no").desc(), F.col("name").asc_nulls_first()]
    return [F.to_json("attributes")] if table in ("dim_reports", "dim_datasets") else []


def silver_tables(model: scans.ScanModel, workspace_pages: DataFrame) -> dict[str, DataFrame]:
    """The silver rows that each gold table takes in, straight from landed documents.

    Objects and grants already lie by their gold key, by which a load looks for the first of each.
    """
    dims = model.object_dimensions(GOLD_KEYS["dim_reports"])

    def objects(collection: str) -> DataFrame:
        return (dims.where(F.col("collection") == collection)
                .select("client", "snapshot_date", "object_id", "attributes"))

    return {
        "dim_users": model.silver_users(), "dim_workspaces": pages.workspace_rows(workspace_pages),
        "dim_reports": objects("reports"), "dim_datasets": objects("datasets"),
        "fact_user_access": model.user_access(GOLD_KEYS["fact_user_access"]), "fact_workspace_content": model.workspace_content(),
    }


def stored_silver(spark: SparkSession, silver_root: str, requested: DataFrame | None = None) -> dict[str, DataFrame]:
    """The silver rows that each gold table takes in, from stored silver tables.

    ``requested`` names the tenant-days to read; without it, all are read.
    """
    columns = _object_columns(spark, silver_root)

    def read(name: str, schema) -> DataFrame:
        if requested is None:
            return read_parquet(spark, f"{silver_root}/{name}", schema)
        return read_partitions(spark, f"{silver_root}/{name}", schema, requested, DAY_PARTITIONS)

    def objects(collection: str) -> DataFrame:
        if collection not in columns:
            return spark.createDataFrame([], "client string, snapshot_date date, object_id string, attributes map<string,string>")
        names = sorted(columns[collection].items())
        schema = StructType([StructField(c, StringType()) for c in ["object_id", *[column for _, column in names], "client"]]
                            + [StructField("snapshot_date", DateType())])
        entries = F.array(*[F.struct(F.lit(name).alias("key"), F.col(column).alias("value")) for name, column in names])
        held = F.filter(entries.cast("array<struct<key:string,value:string>>"), lambda e: e["value"].isNotNull())
        return (read(f"objects/{escape_partition_value(collection)}", schema)
                .select("client", "snapshot_date", "object_id", F.map_from_entries(held).alias("attributes")))

    fixed = {"dim_users": "users", "dim_workspaces": "workspaces", "fact_user_access": "user_access",
             "fact_workspace_content": "workspace_content"}
    return {**{table: read(name, SILVER_SCHEMAS[name]) for table, name in fixed.items()},
            "dim_reports": objects("reports"), "dim_datasets": objects("datasets")}


def load_gold_table(batch: DataFrame, gold_path: str, keys: list[str], order: list,
                    table_name: str, day_col: str = "snapshot_date") -> DataFrame:
    """Append a batch's new keys to an insert-only gold table; returns the audit rows.

    Days load in date order: a key is added on the first batch day holding it, from the
    first row by ``order`` on that day, unless gold already has it. ``dwh_date`` is the
    adding day. Gold lies in buckets of ``keys``, so looking them up moves the batch only.
    The rows to add and the audit are checkpointed before anything is appended, so the
    audit describes gold as it was before this load. Both come from one computation of
    the batch, which the executors keep until the load ends.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        first = merge.first_per_key(batch, keys, [F.col(day_col).asc(), *order]).withColumnRenamed(day_col, "dwh_date")
        table = BucketedTable(spark, gold_path, first.schema, keys)
        added = merge.unseen_rows(first.checkpoint(), table.read(), keys).checkpoint()
        audit = merge.load_audit(batch, added, table.read(), day_col, table_name).checkpoint()
        table.append(added)
    finally:
        batch.unpersist()
    return audit


def silver_to_gold(silver: dict[str, DataFrame], gold_root: str) -> DataFrame:
    """Load silver rows, by gold table, into the gold star schema; returns the load audit.

    One table failing is logged and recorded in ``load_errors`` and does not
    stop the others. The audit is appended to ``load_audit`` under the gold root.
    """
    spark = silver["dim_users"].sparkSession
    audits, errors = [], []
    loads = [lambda t=table, b=batch: load_gold_table(b, f"{gold_root}/{t}", GOLD_KEYS[t], _gold_order(t), t) for table, batch in silver.items()]
    for table, result in zip(silver, side_by_side(spark, loads)):
        if isinstance(result, Exception):
            log.error("gold load of %s failed", table, exc_info=result)
            errors.append((table, str(result)))
        else:
            audits.append(result)
    if errors:
        spark.createDataFrame(errors, "table_name string, error string").write.mode("append") \
            .json(f"{gold_root}/load_errors")
    if not audits:
        raise RuntimeError("no gold table could be loaded: " + "; ".join(f"{table}: {error}" for table, error in errors))
    audit = audits[0]
    for a in audits[1:]:
        audit = audit.unionByName(a)
    audit.write.mode("append").parquet(f"{gold_root}/load_audit")
    return audit


SPEND_SCHEMA = ("client string, subscription_id string, usage_date date, resource_group string, "
                "ResourceType string, MeterCategory string, Currency string, cost decimal(30,6), "
                "source_landed_at timestamp, source_file string, dwh_date date, usage_month date")


def load_cost_history(cost_responses: DataFrame, gold_path: str) -> DataFrame:
    """Maintain the gold spend fact: newest response wins per key; reruns change nothing.

    Only the usage months that the responses speak of are read from an existing fact,
    whose rows compete with the responses through their recorded source landing. Those
    of them that hold a changed key are replaced; other months are left as they are.
    Without a fact, the responses make one, backfill included. Only lists of
    months reach the driver.
    """
    spark = cost_responses.sparkSession
    month = F.trunc("usage_date", "month").alias("usage_month")
    stamp = F.to_date("source_landed_at").alias("dwh_date")
    result = C.spend_history(C.cost_rows(cost_responses)).select("*", stamp, month).checkpoint()
    if path_exists(spark, gold_path):
        months = [row["usage_month"] for row in result.select("usage_month").distinct().collect()]
        existing = read_parquet(spark, gold_path, SPEND_SCHEMA).where(F.col("usage_month").isin(months))
        stored = existing.withColumnsRenamed({"source_landed_at": "landed_at", "source_file": "file_name"})
        landed = result.withColumnsRenamed({"source_landed_at": "landed_at", "source_file": "file_name"})
        result = C.resolve_newest(landed.unionByName(stored)).select("*", stamp, month).checkpoint()
        fresh = result.join(existing, [result[c].eqNullSafe(existing[c]) for c in result.columns], "left_anti")
        changed = [row["usage_month"] for row in fresh.select("usage_month").distinct().collect()]
        if not changed:
            return read_parquet(spark, gold_path, SPEND_SCHEMA)
        result = result.where(F.col("usage_month").isin(changed))
    (result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("usage_month").parquet(gold_path))
    return read_parquet(spark, gold_path, SPEND_SCHEMA)


USAGE_RECORD_SCHEMA = ("subscription_id string, resource_group string, ResourceType string, MeterCategory string, "
                       "record_id bigint, client string, Cost decimal(20,6), usage_date date")
USAGE_COST_SCHEMA = ("client string, subscription_id string, resource_group string, ResourceType string, MeterCategory string, "
                     "cost decimal(30,6), records bigint, dwh_date date, usage_date date")


def refresh_daily_cost(landed_usage: DataFrame, gold_root: str) -> DataFrame:
    """Bring the stored daily costs up to date with newly landed usage records; returns all of them.

    Records are kept by usage day, each once. Only days for which the landing holds a new
    or changed record are read, summed and written again, so landings may come late, in any
    order and repeatedly. Totals are written before the records they come from: a run that
    stops in between is made good by repeating it. Records without a usage day count nowhere.
    Only the list of landed days reaches the driver.
    """
    spark = landed_usage.sparkSession
    records_path, totals_path = f"{gold_root}/usage_cost_records", f"{gold_root}/fact_usage_cost"
    columns = [c.split()[0] for c in USAGE_RECORD_SCHEMA.replace("(20,6)", "").split(", ")]
    landed = C.usage_cost_records(landed_usage.where(F.col("usage_date").isNotNull())).select(*columns).checkpoint()
    if path_exists(spark, records_path):
        days = [row["usage_date"] for row in landed.select("usage_date").distinct().collect()]
        stored = read_parquet(spark, records_path, USAGE_RECORD_SCHEMA).where(F.col("usage_date").isin(days))
        merged = C.usage_cost_records(merge.union_all([landed, stored]).withColumnRenamed("resource_group", "ResourceGroupName")).select(*columns)
        merged = merged.checkpoint()
        news = merged.join(stored, [merged[c].eqNullSafe(stored[c]) for c in columns], "left_anti").select("usage_date").distinct()
        landed = merged.join(news, "usage_date", "left_semi").select(*columns)
    totals = C.record_totals(landed).withColumn("dwh_date", F.col("usage_date"))
    for rows, path in ((totals, totals_path), (landed, records_path)):
        (rows.hint("rebalance", "usage_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("usage_date").parquet(path))
    return read_parquet(spark, totals_path, USAGE_COST_SCHEMA)


# ---- jobs over a landed-data folder, writing into a new run folder ----


def workspace_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver workspaces from the landed listing pages; returns the rows written."""
    landed = Landed(prepare(spark), data_dir)
    return load_workspace_pages(landed.workspace_pages, run_folder(spark, "silver"))


def directory_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver directory users from the landed directory pages; returns the rows written."""
    landed = Landed(prepare(spark), data_dir)
    return load_directory_pages(landed.directory_pages, run_folder(spark, "silver"))


def license_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver user licences from the landed licence responses; returns the rows written."""
    landed = Landed(prepare(spark), data_dir)
    return load_license_responses(landed.license_responses, run_folder(spark, "silver"))


def activity_day_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver report views per tenant-day; returns the rows written."""
    landed = Landed(prepare(spark), data_dir)
    return load_activity_days(landed.activity_events, run_folder(spark, "silver")).select(*A.VIEW_COLUMNS)


def bronze_to_silver_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole scan-to-silver transform; returns rows written per table and tenant-day."""
    landed = Landed(prepare(spark), data_dir)
    return bronze_to_silver(landed.scan_results, landed.workspace_pages, run_folder(spark, "silver"))


def silver_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed snapshot day into a new gold star schema; returns the load audit."""
    landed = Landed(prepare(spark), data_dir)
    root = run_folder(spark, "lake")
    load_gold(landed, root)
    return read_parquet(spark, f"{root}/gold/load_audit")


def load_gold(landed: Landed, root: str) -> str:
    """Load every landed snapshot day into the star schema in ``root``; returns gold's folder."""
    model = scans.ScanModel(store_scans(landed.scan_results, f"{root}/scans"))
    silver_to_gold(silver_tables(model, landed.workspace_pages), f"{root}/gold")
    return f"{root}/gold"


def _gold_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    landed = Landed(prepare(spark), data_dir)
    batch = silver_tables(scans.ScanModel(landed.scan_results, drop_copies=False), landed.workspace_pages)[table]
    path = f"{run_folder(spark, 'gold')}/{table}"
    load_gold_table(batch, path, GOLD_KEYS[table], _gold_order(table), table)
    return read_parquet(spark, path)


def gold_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold user dimension after loading all snapshot days."""
    return _gold_table(spark, data_dir, "dim_users").select("client", "graphId", "emailAddress", "displayName", F.col("dwh_date").alias("first_loaded"))


def gold_fact_user_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold access fact after loading all snapshot days."""
    return _gold_table(spark, data_dir, "fact_user_access").select(*GOLD_KEYS["fact_user_access"], F.col("dwh_date").alias("first_loaded"))


def merge_new_rows(spark: SparkSession, data_dir: str, batch_day: dt.date = DEFAULT_BATCH_DAY,
                   first_target_day: dt.date = DEFAULT_FIRST_TARGET_DAY) -> DataFrame:
    """Insert-only merge of one day's grants into the distinct grants of the days before it.

    The target holds each grant of ``first_target_day`` up to the day before
    ``batch_day`` once, with ``first_seen``; the batch lacks that column, so
    its new rows carry null there.
    """
    landed = Landed(prepare(spark), data_dir)
    keys = ["client", "userID", "objectID", "accessType", "objectType"]
    wanted_days = F.col("snapshot_date").between(F.lit(first_target_day), F.lit(batch_day))
    grants = scans.ScanModel(landed.scan_results.where(wanted_days), drop_copies=False).user_access()
    target = (grants.where(F.col("snapshot_date").between(F.lit(first_target_day),
                                                          F.date_sub(F.lit(batch_day), 1)))
              .groupBy(*keys).agg(F.min("snapshot_date").alias("first_seen")))
    batch = grants.where(F.col("snapshot_date") == F.lit(batch_day)).select(*keys)
    return merge.merge_new_rows(target, batch, keys)


def cost_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold spend fact from all landed cost responses."""
    landed = Landed(prepare(spark), data_dir)
    path = f"{run_folder(spark, 'gold')}/fact_cloud_spend"
    return load_cost_history(landed.cost_responses, path).select(
        "client", *C.SPEND_KEY, "Currency", "cost")


def _silver_scan_table(spark: SparkSession, data_dir: str, name: str, build, drop_copies: bool = True) -> DataFrame:
    landed = Landed(prepare(spark), data_dir)
    rows = build(scans.ScanModel(landed.scan_results, drop_copies=drop_copies))
    requested = landed.scan_results.select(*DAY_PARTITIONS).distinct()
    path = f"{run_folder(spark, 'silver')}/{name}"
    schema = _write_silver(rows, path, requested)
    return read_partitions(spark, path, schema, requested, DAY_PARTITIONS)


def user_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver user_access for every scanned tenant-day; returns the rows written."""
    return _silver_scan_table(spark, data_dir, "user_access", lambda m: m.user_access(), drop_copies=False)


def workspace_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver workspace_content for every scanned tenant-day; returns the rows written."""
    return _silver_scan_table(spark, data_dir, "workspace_content", lambda m: m.workspace_content())


def scan_datasources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver datasources for every scanned tenant-day; returns the rows written."""
    return _silver_scan_table(spark, data_dir, "datasources", lambda m: m.datasources(), drop_copies=False)


def scan_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver rejects for every scanned tenant-day; returns the rows written."""
    return _silver_scan_table(spark, data_dir, "rejects", lambda m: m.rejects())


def object_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one silver table per collection; returns the de-duplicated attribute rows."""
    landed = Landed(prepare(spark), data_dir)
    dims = scans.ScanModel(landed.scan_results, drop_copies=False).object_dimensions().checkpoint()
    requested = landed.scan_results.select(*DAY_PARTITIONS).distinct()
    root = run_folder(spark, "silver")
    for collection, table in object_tables(dims, root).items():
        _write_silver(table, f"{root}/objects/{escape_partition_value(collection)}", requested)
    return dims
