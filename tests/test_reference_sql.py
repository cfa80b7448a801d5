"""Each job against its reference SQL, on the smallest data set and on the odd-rows copy."""

from __future__ import annotations

import pytest

from govlake.plans import activity, activity_sql, costs, costs_sql, directory, directory_sql, lake, scans
from govlake.plans import gold, governance_sql, scans_sql, streams
from tests.compare import assert_same, duckdb_over
from tests.conftest import landed_dirs

CASES = {
    "activity_day_extract": (lake.activity_day_extract, activity_sql.ACTIVITY_DAY_EXTRACT),
    "report_views_daily": (activity.report_views_daily, activity_sql.REPORT_VIEWS_DAILY),
    "top_reports_per_tenant": (activity.top_reports_per_tenant, activity_sql.TOP_REPORTS_PER_TENANT),
    "consumption_method_share": (activity.consumption_method_share, activity_sql.CONSUMPTION_METHOD_SHARE),
    "daily_active_users": (activity.daily_active_users, activity_sql.DAILY_ACTIVE_USERS),
    "rolling_28d_active_users": (activity.rolling_28d_active_users, activity_sql.ROLLING_28D_ACTIVE_USERS),
    "user_last_activity": (activity.user_last_activity, activity_sql.USER_LAST_ACTIVITY),
    "viewing_sessions": (activity.viewing_sessions, activity_sql.VIEWING_SESSIONS),
    "export_activity_by_user": (activity.export_activity_by_user, activity_sql.EXPORT_ACTIVITY_BY_USER),
    "late_activity_files": (activity.late_activity_files, activity_sql.LATE_ACTIVITY_FILES),
    "duplicate_event_audit": (activity.duplicate_event_audit, activity_sql.DUPLICATE_EVENT_AUDIT),
    "missing_activity_days": (activity.missing_activity_days, activity_sql.MISSING_ACTIVITY_DAYS),
    "landed_file_inventory": (activity.landed_file_inventory, activity_sql.LANDED_FILE_INVENTORY),
    "incremental_activities": (streams.incremental_activities, activity_sql.INCREMENTAL_ACTIVITIES),
    "subscription_match": (costs.subscription_match, costs_sql.SUBSCRIPTION_MATCH),
    "cost_backfill_plan": (costs.cost_backfill_plan, costs_sql.COST_BACKFILL_PLAN),
    "cost_rows": (costs.cost_rows, costs_sql.COST_ROWS),
    "cost_history_load": (lake.cost_history_load, costs_sql.COST_HISTORY_LOAD),
    "daily_cost": (costs.daily_cost, costs_sql.DAILY_COST),
    "cost_reconciliation": (costs.cost_reconciliation, costs_sql.COST_RECONCILIATION),
    "spend_by_tenant_month": (costs.spend_by_tenant_month, costs_sql.SPEND_BY_TENANT_MONTH),
    "spend_rollup": (costs.spend_rollup, costs_sql.SPEND_ROLLUP),
    "spend_trend_7d": (costs.spend_trend_7d, costs_sql.SPEND_TREND_7D),
    "spend_anomalies": (costs.spend_anomalies, costs_sql.SPEND_ANOMALIES),
    "workspace_snapshot_load": (lake.workspace_snapshot_load, directory_sql.WORKSPACE_SNAPSHOT_LOAD),
    "workspace_inventory_current": (directory.workspace_inventory_current,
                                    directory_sql.WORKSPACE_INVENTORY_CURRENT),
    "scan_batches": (directory.scan_batches, directory_sql.SCAN_BATCHES),
    "directory_snapshot_load": (lake.directory_snapshot_load, directory_sql.DIRECTORY_SNAPSHOT_LOAD),
    "license_snapshot_load": (lake.license_snapshot_load, directory_sql.LICENSE_SNAPSHOT_LOAD),
    "licence_counts_by_sku": (directory.licence_counts_by_sku, directory_sql.LICENCE_COUNTS_BY_SKU),
    "licence_changes": (directory.licence_changes, directory_sql.LICENCE_CHANGES),
    "idle_licences": (directory.idle_licences, directory_sql.IDLE_LICENCES),
    "capacity_view_load": (directory.capacity_view_load, directory_sql.CAPACITY_VIEW_LOAD),
    "scan_workspaces": (scans.scan_workspaces, scans_sql.SCAN_WORKSPACES),
    "workspace_content": (lake.workspace_content, scans_sql.WORKSPACE_CONTENT),
    "workspace_grants": (scans.workspace_grants, scans_sql.WORKSPACE_GRANTS),
    "object_grants": (scans.object_grants, scans_sql.OBJECT_GRANTS),
    "user_access": (lake.user_access, scans_sql.USER_ACCESS),
    "silver_users": (scans.silver_users, scans_sql.SILVER_USERS),
    "object_dimensions": (lake.object_dimensions, scans_sql.OBJECT_DIMENSIONS),
    "scan_rejects": (lake.scan_rejects, scans_sql.SCAN_REJECTS),
    "effective_report_access": (scans.effective_report_access, scans_sql.EFFECTIVE_REPORT_ACCESS),
    "access_changes": (scans.access_changes, scans_sql.ACCESS_CHANGES),
    "workspace_admin_coverage": (scans.workspace_admin_coverage, scans_sql.WORKSPACE_ADMIN_COVERAGE),
    "external_principal_grants": (scans.external_principal_grants, scans_sql.EXTERNAL_PRINCIPAL_GRANTS),
    "content_changes": (scans.content_changes, scans_sql.CONTENT_CHANGES),
    "report_catalog": (scans.report_catalog, scans_sql.REPORT_CATALOG),
    "gold_dim_users": (lake.gold_dim_users, scans_sql.GOLD_DIM_USERS),
    "gold_fact_user_access": (lake.gold_fact_user_access, scans_sql.GOLD_FACT_USER_ACCESS),
    "merge_new_rows": (lake.merge_new_rows, scans_sql.MERGE_NEW_ROWS),
    "unused_reports": (directory.unused_reports, scans_sql.UNUSED_REPORTS),
    "tenant_daily_summary": (directory.tenant_daily_summary, scans_sql.TENANT_DAILY_SUMMARY),
    "department_adoption": (directory.department_adoption, governance_sql.DEPARTMENT_ADOPTION),
    "scan_coverage": (directory.scan_coverage, governance_sql.SCAN_COVERAGE),
    "licence_cost_allocation": (directory.licence_cost_allocation, governance_sql.LICENCE_COST_ALLOCATION),
    "workspace_capacity_moves": (directory.workspace_capacity_moves, governance_sql.WORKSPACE_CAPACITY_MOVES),
    "spend_by_resource_group_trend": (costs.spend_by_resource_group_trend, governance_sql.SPEND_BY_RESOURCE_GROUP_TREND),
    "report_owner_changes": (scans.report_owner_changes, governance_sql.REPORT_OWNER_CHANGES),
    "object_history": (gold.object_versions, governance_sql.OBJECT_HISTORY),
    "dataset_lineage": (scans.dataset_lineage, scans_sql.DATASET_LINEAGE),
    "datasource_exposure": (scans.datasource_exposure, governance_sql.DATASOURCE_EXPOSURE),
    "schema_drift": (scans.schema_drift, governance_sql.SCHEMA_DRIFT),
    "table_freshness": (gold.table_freshness, governance_sql.TABLE_FRESHNESS),
    "datasource_usage": (scans.datasource_usage, scans_sql.DATASOURCE_USAGE),
}


@pytest.mark.parametrize("data_dir", landed_dirs())
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, data_dir), duckdb_over(data_dir), sql)
