"""Jobs over listings, directory users and licences, and the questions joining them.

Each function takes a session and the folder holding the landed tables and
returns a DataFrame without collecting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from govlake.operators import access, governance as G, pages, scans
from govlake.operators.activity import distinct_events, report_views
from govlake.plans.lake import store_scans
from govlake.session import prepare, run_folder
from govlake.sources.tables import Landed


def _landed(spark: SparkSession, data_dir: str) -> Landed:
    return Landed(prepare(spark), data_dir)


def workspace_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver workspaces from the landed listing pages (not written)."""
    return pages.workspace_rows(_landed(spark, data_dir).workspace_pages)


def workspace_inventory_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each workspace's latest listed state with first and last listed day."""
    return pages.workspace_inventory(_landed(spark, data_dir).workspace_pages)


def scan_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed workspace ids cut into scan requests of at most 100."""
    return pages.scan_batches(_landed(spark, data_dir).workspace_pages, 100)


def directory_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver directory users from the landed directory pages (not written)."""
    return pages.directory_users(_landed(spark, data_dir).directory_pages)


def user_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences per directory user and day (not written)."""
    return pages.user_licenses(_landed(spark, data_dir).license_responses)


def licence_counts_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users holding each product per tenant and day."""
    return pages.licence_counts_by_sku(user_licenses(spark, data_dir))


def licence_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products assigned and removed per user between consecutive snapshot days."""
    landed = _landed(spark, data_dir)
    pairs = access.consecutive_days(landed.license_responses)
    return pages.licence_changes(pages.user_licenses(landed.license_responses), pairs)


def idle_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licensed, enabled users with no activity in the 29 days up to the latest snapshot."""
    landed = _landed(spark, data_dir)
    return G.idle_licences(pages.user_licenses(landed.license_responses), landed.license_responses,
                           pages.directory_users(landed.directory_pages),
                           distinct_events(landed.activity_events), 29)


def disabled_users_with_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disabled directory accounts that still hold grants."""
    landed = _landed(spark, data_dir)
    model = scans.ScanModel(scans.latest_snapshot_rows(landed.scan_results), drop_copies=False)
    return G.disabled_users_with_access(pages.directory_users(landed.directory_pages),
                                        landed.directory_pages, model.user_access(), landed.scan_results)


def capacity_view_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily report views per dedicated capacity."""
    landed = _landed(spark, data_dir)
    return G.capacity_view_load(report_views(landed.activity_events),
                                pages.workspace_rows(landed.workspace_pages))


def tenant_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant and day: workspaces, objects, grants, users, views and viewers."""
    landed = _landed(spark, data_dir)
    model = scans.ScanModel(store_scans(landed.scan_results, f"{run_folder(spark, 'silver')}/scans"))
    return G.tenant_daily_summary(landed.scan_results, landed.activity_events, model.workspaces,
                                  model.workspace_content(), model.user_access(), model.silver_users(),
                                  report_views(landed.activity_events))


def unused_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reports with no views in the 29 days up to the latest snapshot."""
    landed = _landed(spark, data_dir)
    model = scans.ScanModel(scans.latest_snapshot_rows(landed.scan_results), drop_copies=False)
    return G.unused_reports(model.workspace_content(), landed.scan_results,
                            report_views(landed.activity_events), 29)


def grants_without_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest report grants whose holder never viewed the report."""
    landed = _landed(spark, data_dir)
    model = scans.ScanModel(scans.latest_snapshot_rows(landed.scan_results), drop_copies=False)
    return G.grants_without_use(model.user_access(), landed.scan_results, model.silver_users(),
                                pages.directory_users(landed.directory_pages), landed.directory_pages,
                                report_views(landed.activity_events))


def views_without_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views by principals holding no grant on the report or its workspace."""
    landed = _landed(spark, data_dir)
    model = scans.ScanModel(store_scans(landed.scan_results, f"{run_folder(spark, 'silver')}/scans"))
    logins = G.principal_logins(pages.directory_users(landed.directory_pages), model.silver_users())
    return G.views_without_access(report_views(landed.activity_events), model.user_access(), model.workspace_content(),
                                  landed.scan_results, logins)


def department_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people of each department view reports, and how often."""
    landed = _landed(spark, data_dir)
    latest = G.on_latest_day(landed.directory_pages, G.latest_day(landed.directory_pages))
    return G.department_adoption(pages.directory_users(latest), report_views(landed.activity_events))


def scan_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed workspaces that no scan of their day returned, to be scanned again."""
    landed = _landed(spark, data_dir)
    return G.scan_coverage(pages.workspace_rows(landed.workspace_pages),
                           scans.ScanModel(landed.scan_results, drop_copies=False).workspaces)


def licence_cost_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cost of the licences each tenant holds per product, by the landed price lists."""
    return G.licence_cost_allocation(licence_counts_by_sku(spark, data_dir), _landed(spark, data_dir).sku_prices)


def workspace_capacity_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workspaces that moved between dedicated capacities over all listings, archived ones included."""
    landed = _landed(spark, data_dir)
    return G.capacity_moves(pages.workspace_rows(landed.workspace_archive_pages)
                            .unionByName(pages.workspace_rows(landed.workspace_pages)))
