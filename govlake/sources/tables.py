"""Declared schemas of the landed (bronze) tables and a reader for them.

Landed tables are read with a declared schema rather than an inferred one, so
a day that lands no files, or a file written by an older extractor, still has
the columns downstream jobs select. Parquet scans prune to the columns a job
selects and push its filters down; nothing here reads more than asked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACTIVITY_EVENT_COLUMNS = (
    "Id string, RecordType int, CreationTime string, Operation string, OrganizationId string, "
    "UserType int, UserKey string, Workload string, UserId string, ClientIP string, "
    "UserAgent string, Activity string, ItemName string, WorkspaceId string, "
    "WorkSpaceName string, ReportId string, ReportName string, ReportType string, "
    "DatasetId string, DatasetName string, DashboardId string, DashboardName string, "
    "ConsumptionMethod string, DistributionMethod string, IsSuccess boolean, ActivityId string"
)

# Schemas of the landed tables, as the extract jobs write them.
LANDED_SCHEMAS = {
    "tenants": "client string, service string, enabled boolean, onboarded_on date",
    "subscription_registry": "name string, subscription_id string, enabled boolean, updated_on timestamp",
    "workspace_pages": "client string, snapshot_date date, page_no int, landed_at timestamp, body string",
    "scan_results": ("client string, snapshot_date date, batch_no int, scan_id string, "
                     "landed_at timestamp, body string"),
    "activity_events": ("client string, activity_date date, file_name string, landed_at timestamp, "
                        + ACTIVITY_EVENT_COLUMNS),
    "directory_pages": "client string, snapshot_date date, page_no int, landed_at timestamp, body string",
    "license_responses": ("client string, snapshot_date date, user_id string, status_code smallint, "
                          "landed_at timestamp, body string"),
    "usage_records": ("record_id bigint, client string, subscription_id string, usage_date date, "
                      "ResourceGroupName string, ResourceType string, MeterCategory string, "
                      "Cost decimal(20,6)"),
    "workspace_archive_pages": "client string, snapshot_date date, page_no int, landed_at timestamp, body string",
    "sku_prices": ("skuPartNumber string, currency string, monthly_price decimal(20,6), valid_from date, "
                   "landed_at timestamp"),
    "cost_responses": ("client string, subscription_id string, file_name string, timeframe string, "
                       "landed_at timestamp, body string"),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of landed table ``name`` below ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(LANDED_SCHEMAS[name]).parquet(table_path(data_dir, name))


class Landed:
    """The landed tables of one lake folder, read on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in LANDED_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_landed(self.spark, self.data_dir, name)
        return self._frames[name]
