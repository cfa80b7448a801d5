"""Jobs over landed report activity: views, active users, sessions and audits.

Each function takes a session and the folder holding the landed tables and
returns a DataFrame without collecting anything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from govlake.operators import activity as A
from govlake.session import prepare
from govlake.sources.tables import Landed

# Day the look-back of the missing-day report ends on (today, in the daily run).
DEFAULT_AS_OF = dt.date(2024, 1, 30)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return Landed(spark, data_dir).activity_events


def activity_day_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver report views of every tenant-day (latest landing, inside the UTC day)."""
    return A.report_views(_events(spark, data_dir))


def report_views_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and distinct viewers per report and day."""
    return A.report_views_daily(A.report_views(_events(spark, data_dir)))


def approx_daily_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct viewers per report and day."""
    return A.approx_daily_viewers(A.report_views(_events(spark, data_dir)))


def top_reports_per_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tenant's ten most viewed reports over the whole period."""
    return A.top_reports(A.report_views(_events(spark, data_dir)), 10)


def consumption_method_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of views by consumption method per tenant."""
    return A.consumption_method_share(A.report_views(_events(spark, data_dir)))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users and events per tenant and UTC day."""
    return A.daily_active_users(A.timed_events(_events(spark, data_dir)))


def rolling_28d_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users active in the trailing 28 days, every day of each tenant's span."""
    return A.rolling_active_users(A.timed_events(_events(spark, data_dir)), 28)


def user_last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last activity per user, as input to licence reclamation."""
    return A.user_last_activity(A.timed_events(_events(spark, data_dir)))


def viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user sessions split by more than 30 minutes of inactivity."""
    return A.viewing_sessions(A.timed_events(_events(spark, data_dir)), 30)


def export_activity_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports and shares of reports per user and day."""
    return A.export_activity_by_user(A.timed_events(_events(spark, data_dir)))


def late_activity_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity file landings that were late or repeated."""
    return A.late_activity_files(_events(spark, data_dir))


def duplicate_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids that occur in more than one landed row."""
    return A.duplicate_event_audit(_events(spark, data_dir))


def missing_activity_days(spark: SparkSession, data_dir: str,
                          as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """BI tenant-days of the 29-day look-back with no landed activity file."""
    landed = Landed(prepare(spark), data_dir)
    return A.missing_activity_days(landed.tenants, landed.activity_events, as_of)


def landed_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of landed activity and cost files parsed from their names."""
    landed = Landed(prepare(spark), data_dir)
    return A.landed_file_inventory(landed.activity_events, landed.cost_responses)


def activity_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-days with views or exports far above the user's recent pattern."""
    return A.activity_anomalies(A.timed_events(_events(spark, data_dir)))
