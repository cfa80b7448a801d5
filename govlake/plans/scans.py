"""Jobs over landed workspace scans: silver tables and access questions.

Each function takes a session and the folder holding the landed tables and
returns a DataFrame; nothing is collected. Jobs that only need the latest
snapshot filter scan rows to that day before any document is parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlake.operators import access, monitoring, scans
from govlake.session import prepare
from govlake.sources.tables import Landed


def _model(spark: SparkSession, data_dir: str) -> scans.ScanModel:
    return scans.ScanModel(Landed(prepare(spark), data_dir).scan_results)


def _sets(spark: SparkSession, data_dir: str, latest_only: bool = False) -> scans.ScanModel:
    """The scans for jobs whose results are distinct values, which copies of a scan don't change."""
    rows = Landed(prepare(spark), data_dir).scan_results
    return scans.ScanModel(scans.latest_snapshot_rows(rows) if latest_only else rows, drop_copies=False)


def scan_workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workspace documents of all landed scans, one row per workspace per scan."""
    return _model(spark, data_dir).scan_workspaces()


def workspace_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every collection element of every scanned workspace as a JSON document."""
    return _model(spark, data_dir).workspace_objects()


def workspace_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge rows from workspaces to the objects they contain."""
    return _model(spark, data_dir).workspace_content()


def workspace_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each workspace member's right on its workspace."""
    return _model(spark, data_dir).workspace_grants()


def object_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each object-level principal's right on its object."""
    return _model(spark, data_dir).object_grants()


def user_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct silver access table: who has which right on what, per day."""
    return _sets(spark, data_dir).user_access()


def silver_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver users: workspace members' id, email and display name per day."""
    return _sets(spark, data_dir).silver_users()


def object_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """String attributes of each object, de-duplicated, per collection and day."""
    return _sets(spark, data_dir).object_dimensions()


def scan_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principals and objects that cannot be used, with the reason."""
    return _model(spark, data_dir).rejects()


def scan_datasources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver data-source instances per tenant and day."""
    return _sets(spark, data_dir).datasources()


def access_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grants added and removed between consecutive snapshot days."""
    prepare(spark)
    landed = Landed(spark, data_dir)
    model = scans.ScanModel(landed.scan_results, drop_copies=False)
    return access.access_changes(model.user_access(), landed.scan_results)


def report_owner_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report owners gained and lost between consecutive snapshot days, for handover reviews."""
    landed = Landed(prepare(spark), data_dir)
    return access.report_owner_changes(scans.ScanModel(landed.scan_results, drop_copies=False).elements, landed.scan_results)


def content_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects added, removed or renamed between consecutive snapshot days."""
    prepare(spark)
    landed = Landed(spark, data_dir)
    model = scans.ScanModel(landed.scan_results, drop_copies=False)
    return access.content_changes(model.workspace_content(), model.object_dimensions(),
                                  landed.scan_results)


def effective_report_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who reaches each report, directly or through its workspace, on the latest day."""
    model = _sets(spark, data_dir, latest_only=True)
    return access.effective_report_access(model.user_access(), model.workspace_content())


def external_principal_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grants held by principals whose email domain is not the tenant's own."""
    model = _sets(spark, data_dir, latest_only=True)
    return access.external_principal_grants(model.user_access(), model.silver_users())


def workspace_admin_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admins and members per workspace on the latest day, flagging workspaces without an admin."""
    model = _sets(spark, data_dir, latest_only=True)
    return access.workspace_admin_coverage(model.workspaces, model.workspace_grants())


def dataset_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report to dataset to data source lineage on the latest day."""
    model = _sets(spark, data_dir, latest_only=True)
    return access.dataset_lineage(model.elements, model.datasources())


def datasource_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Datasets and reports depending on each data source on the latest day."""
    model = _sets(spark, data_dir, latest_only=True)
    return access.datasource_usage(model.elements, model.datasources())


def datasource_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who can see data from each source on the latest day, for security reviews."""
    model = _sets(spark, data_dir, latest_only=True)
    return access.datasource_exposure(model.elements, model.datasources(), model.user_access())


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members that appeared in or vanished from the scanned documents, or changed their type, from day to day."""
    landed = Landed(prepare(spark), data_dir)
    return monitoring.schema_drift(scans.ScanModel(landed.scan_results).workspaces, landed.scan_results)


def report_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reports with workspace and dataset names, for catalog browsing."""
    model = _sets(spark, data_dir, latest_only=True)
    return access.report_catalog(model.object_dimensions(), model.workspace_content(),
                                 model.workspaces)


def workspace_user_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of principals connected through shared workspaces, on the latest day."""
    from govlake.operators.graph import connected_components

    model = _sets(spark, data_dir, latest_only=True)
    edges = (model.workspace_grants()
             .select("client", F.col("objectID").alias("group_id"), F.col("userID").alias("node")))
    return connected_components(edges)
