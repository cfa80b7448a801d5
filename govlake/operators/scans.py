"""Flatten landed workspace metadata scans into silver tables.

A scan result holds up to 100 workspace documents. Each workspace carries its
members (``users``) and any number of object collections (``reports``,
``datasets``, ``dataflows``, ... and names not known in advance). Each object
may carry its own ``users``. Everything here is narrow (parse, explode,
project) except the de-duplications the silver tables require, so a whole
lake of scans flattens in one pass with no data brought to the driver.

Row identity: scan rows landed twice under one ``scan_id`` are the same scan
and are read once. Finding copies shuffles the documents, so it is left out
where the result is a set anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.functions.scalars import (
    access_right,
    json_array,
    json_members,
    json_string,
    member_or_empty,
    object_id,
    object_type,
    parse_document,
    sorted_entries,
    string_members,
)

SCAN_KEYS = ["client", "snapshot_date"]


def latest_snapshot_rows(scan_results: DataFrame) -> DataFrame:
    """Scan rows of each client's latest snapshot day.

    The latest day is found from the (tiny) per-client maximum, computed over
    the key columns only, and applied as a semi join before any body is
    parsed, so older days are never decoded.
    """
    latest = scan_results.groupBy("client").agg(F.max("snapshot_date").alias("snapshot_date"))
    return scan_results.join(latest, SCAN_KEYS, "left_semi")


def parse_scans(scan_results: DataFrame, drop_copies: bool = True) -> DataFrame:
    """One row per scan with its parsed document; unparseable bodies dropped."""
    scans = scan_results.dropDuplicates(["scan_id"]) if drop_copies else scan_results
    return (scans.select("client", "snapshot_date", "batch_no", "scan_id",
                         parse_document("body").alias("doc"))
            .where(F.col("doc").isNotNull()))


def scanned_workspaces(parsed: DataFrame) -> DataFrame:
    """One row per workspace element of each scan: ``workspace`` (variant) and ``workspace_id``."""
    return (parsed
            .select("client", "snapshot_date", "batch_no", "scan_id",
                    F.explode(json_array("doc", "$.workspaces")).alias("workspace"))
            .withColumn("workspace_id", json_string("workspace", "$.id")))


def workspace_principals(workspaces: DataFrame) -> DataFrame:
    """Each element of a workspace's ``users`` list, with its members as a map."""
    return (workspaces
            .select("client", "snapshot_date", "workspace_id",
                    F.explode(json_array("workspace", "$.users")).alias("principal"))
            .withColumn("members", json_members("principal")))


def collection_elements(workspaces: DataFrame) -> DataFrame:
    """One row per element of every array-valued workspace member other than ``users``.

    Collection names are discovered from the data; ``object_type`` is the
    name with all trailing ``s`` removed. ``element`` is the raw variant and
    ``members`` its object members (null when the element is not an object).
    """
    members = workspaces.select("client", "snapshot_date", "workspace_id",
                                F.explode(json_members("workspace")).alias("collection", "value"))
    return (members
            .where(F.col("collection") != F.lit("users"))
            .select("client", "snapshot_date", "workspace_id", "collection",
                    object_type("collection").alias("object_type"),
                    F.explode(json_array("value")).alias("element"))
            .withColumn("members", json_members("element"))
            .withColumn("object_id", object_id("element")))


def object_principals(elements: DataFrame) -> DataFrame:
    """Each element of a collection object's ``users`` list."""
    return (elements
            .where(F.col("members").isNotNull())
            .select("client", "snapshot_date", "workspace_id", "object_type", "object_id",
                    F.explode(json_array("element", "$.users")).alias("principal"))
            .withColumn("members", json_members("principal")))


def _grant_rows(principals: DataFrame, object_col: str, type_col) -> DataFrame:
    graph_id = json_string("principal", "$.graphId")
    right = access_right("members")
    return (principals
            .select("client", "snapshot_date",
                    graph_id.alias("userID"),
                    F.col(object_col).alias("objectID"),
                    right.alias("accessType"),
                    type_col.alias("objectType"))
            .where(F.col("userID").isNotNull() & F.col("accessType").isNotNull()))


def workspace_grants(workspaces: DataFrame) -> DataFrame:
    """Each workspace member's right on its workspace; repeats kept."""
    return _grant_rows(workspace_principals(workspaces), "workspace_id", F.lit("workspace"))


def object_grants(elements: DataFrame) -> DataFrame:
    """Each object-level principal's right on its object; repeats kept."""
    return _grant_rows(object_principals(elements), "object_id", F.col("object_type"))


def distinct_rows(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``rows`` without repeats.

    With ``keys``, rows equal in these meet in one task, so that a later step by them needs no
    second shuffle. Rows then move before repeats are dropped: for rows that hold few.
    """
    return (rows.repartition(*keys) if keys else rows).distinct()


def user_access(workspaces: DataFrame, elements: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Distinct union of workspace and object grants: who has which right on what."""
    return distinct_rows(workspace_grants(workspaces).unionByName(object_grants(elements)), keys)


def silver_users(workspaces: DataFrame) -> DataFrame:
    """Workspace members projected to id, email and display name, de-duplicated.

    An absent email or name becomes ``''``; an explicit JSON null stays null.
    Members without an access right are still users.
    """
    principals = workspace_principals(workspaces)
    return (principals
            .select("client", "snapshot_date",
                    json_string("principal", "$.graphId").alias("graphId"),
                    member_or_empty("members", "emailAddress").alias("emailAddress"),
                    member_or_empty("members", "displayName").alias("displayName"))
            .where(F.col("graphId").isNotNull())
            .distinct())


def workspace_content(elements: DataFrame) -> DataFrame:
    """Bridge from workspaces to the objects they contain, once per occurrence."""
    return (elements
            .where(F.col("members").isNotNull() & F.col("object_id").isNotNull())
            .select("client", "snapshot_date",
                    F.col("workspace_id").alias("workspaceID"),
                    F.col("object_id").alias("objectID"),
                    F.col("object_type").alias("objectType")))


def workspace_objects(elements: DataFrame) -> DataFrame:
    """Every collection element as compact JSON, with its collection and type."""
    return elements.select("client", "snapshot_date", "workspace_id", "collection", "object_type",
                           F.to_json("element").alias("object_json"))


def object_dimensions(elements: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Each object's string-valued attributes, de-duplicated on the whole map."""
    rows = distinct_rows(elements
                         .where(F.col("members").isNotNull())
                         .select("client", "snapshot_date", "collection", "object_type", "object_id",
                                 sorted_entries(string_members("members")).alias("entries")), keys)
    return rows.select("client", "snapshot_date", "collection", "object_type", "object_id",
                       F.map_from_entries("entries").alias("attributes"))


def scan_workspaces(workspaces: DataFrame) -> DataFrame:
    """One row per workspace per scan, with the document as compact JSON."""
    return workspaces.select("client", "snapshot_date", "batch_no", "scan_id", "workspace_id",
                             F.to_json("workspace").alias("workspace_json"))


def scan_rejects(workspaces: DataFrame, elements: DataFrame) -> DataFrame:
    """Principals and objects the transform cannot use, each with a reason.

    ``missing_graph_id``: principal without a graphId. ``missing_access_right``:
    principal with a graphId but no right. ``missing_object_id``: collection
    element with neither a non-empty ``id`` nor an ``objectId``.
    """
    ws_principals = workspace_principals(workspaces).withColumn("object_type", F.lit("workspace"))
    obj_principals = object_principals(elements).drop("object_id")
    principals = ws_principals.unionByName(obj_principals)
    graph_id = json_string("principal", "$.graphId")
    reason = (F.when(graph_id.isNull(), F.lit("missing_graph_id"))
              .when(access_right("members").isNull(), F.lit("missing_access_right")))
    bad_principals = (principals
                      .select("client", "snapshot_date", "workspace_id", "object_type",
                              reason.alias("reason"), F.to_json("principal").alias("record_json"))
                      .where(F.col("reason").isNotNull()))
    bad_objects = (elements
                   .where(F.col("object_id").isNull())
                   .select("client", "snapshot_date", "workspace_id", "object_type",
                           F.lit("missing_object_id").alias("reason"),
                           F.to_json("element").alias("record_json")))
    return bad_principals.unionByName(bad_objects)


def scan_datasources(parsed: DataFrame) -> DataFrame:
    """Data-source instances of each scan, de-duplicated within a tenant-day.

    Duplicates ignore ``scan_id``; the smallest scan id is kept.
    """
    items = parsed.select("client", "snapshot_date", "scan_id",
                          F.explode(json_array("doc", "$.datasourceInstances")).alias("ds"))
    details = json_members("ds", "$.connectionDetails")
    flat = items.select(
        "client", "snapshot_date", "scan_id",
        json_string("ds", "$.datasourceId").alias("datasourceId"),
        json_string("ds", "$.datasourceType").alias("datasourceType"),
        json_string("ds", "$.gatewayId").alias("gatewayId"),
        F.when(details.isNotNull(), sorted_entries(string_members(details))).alias("entries"))
    keys = ["client", "snapshot_date", "datasourceId", "datasourceType", "gatewayId", "entries"]
    return (flat.groupBy(*keys).agg(F.min("scan_id").alias("scan_id"))
            .select("client", "snapshot_date", "scan_id", "datasourceId", "datasourceType",
                    "gatewayId", F.map_from_entries("entries").alias("connection_details")))


class ScanModel:
    """The flattened views of a set of scan results, built once per job.

    ``scan_results`` are landed scans, or stored ones whose document ``doc`` is parsed
    already: jobs that need several views should read these. Without ``drop_copies``,
    rows of scans landed twice repeat: for jobs that only take distinct values. ``keys`` of
    a view are those of ``distinct_rows``.
    """

    def __init__(self, scan_results: DataFrame, drop_copies: bool = True):
        self.parsed = scan_results if "doc" in scan_results.columns else parse_scans(scan_results, drop_copies)
        self.workspaces = scanned_workspaces(self.parsed)
        self.elements = collection_elements(self.workspaces)

    def user_access(self, keys: list[str] | None = None) -> DataFrame:
        return user_access(self.workspaces, self.elements, keys)

    def workspace_grants(self) -> DataFrame:
        return workspace_grants(self.workspaces)

    def object_grants(self) -> DataFrame:
        return object_grants(self.elements)

    def silver_users(self) -> DataFrame:
        return silver_users(self.workspaces)

    def workspace_content(self) -> DataFrame:
        return workspace_content(self.elements)

    def workspace_objects(self) -> DataFrame:
        return workspace_objects(self.elements)

    def object_dimensions(self, keys: list[str] | None = None) -> DataFrame:
        return object_dimensions(self.elements, keys)

    def scan_workspaces(self) -> DataFrame:
        return scan_workspaces(self.workspaces)

    def rejects(self) -> DataFrame:
        return scan_rejects(self.workspaces, self.elements)

    def datasources(self) -> DataFrame:
        return scan_datasources(self.parsed)
