"""Jobs over cloud-cost data: subscription matching, backfill planning, spend.

Dates that a daily run would take from the calendar are parameters with the
defaults of the landed data set: the run day ``as_of`` and the usage range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from govlake.operators import costs as C
from govlake.session import prepare
from govlake.sources.tables import Landed

DEFAULT_AS_OF = dt.date(2024, 1, 30)
# Usage range summed by the daily cost job: the 365 days ending on the run day.
DEFAULT_USAGE_FROM = dt.date(2023, 1, 31)
DEFAULT_USAGE_TO = dt.date(2024, 1, 30)


def _landed(spark: SparkSession, data_dir: str) -> Landed:
    return Landed(prepare(spark), data_dir)


def subscription_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry subscriptions matched to cost tenants, with ambiguous names flagged."""
    landed = _landed(spark, data_dir)
    return C.subscription_match(landed.tenants, landed.subscription_registry)


def cost_backfill_plan(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Backfill or daily extract per matched subscription."""
    landed = _landed(spark, data_dir)
    matches = C.subscription_match(landed.tenants, landed.subscription_registry)
    return C.cost_backfill_plan(matches, landed.cost_responses, as_of)


def cost_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of all landed cost responses."""
    return C.cost_rows(_landed(spark, data_dir).cost_responses)


def spend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spend per key from the newest response holding it (not written)."""
    return C.spend_history(C.cost_rows(_landed(spark, data_dir).cost_responses))


def daily_cost(spark: SparkSession, data_dir: str, from_date: dt.date = DEFAULT_USAGE_FROM,
               to_date: dt.date = DEFAULT_USAGE_TO) -> DataFrame:
    """Exact usage cost per subscription, day, resource group, type and meter."""
    return C.daily_cost(_landed(spark, data_dir).usage_records, from_date, to_date)


def cost_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported against usage-computed spend per subscription and day."""
    landed = _landed(spark, data_dir)
    history = C.spend_history(C.cost_rows(landed.cost_responses))
    usage = C.daily_cost(landed.usage_records, DEFAULT_USAGE_FROM, DEFAULT_USAGE_TO)
    return C.cost_reconciliation(history, usage)


def spend_by_tenant_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per tenant, currency and month."""
    return C.spend_by_tenant_month(spend_history(spark, data_dir))


def spend_by_resource_group_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend per resource group with its change from the month before."""
    return C.resource_group_trend(spend_history(spark, data_dir))


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend totals with subtotals by subscription, resource type and meter."""
    return C.spend_rollup(daily_cost(spark, data_dir))


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.daily_series(spend_history(spark, data_dir))


def spend_trend_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spend with its trailing seven-day average."""
    return C.spend_trend(_series(spark, data_dir), 7)


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose spend exceeds three times the median of the previous 28 days."""
    return C.spend_anomalies(_series(spark, data_dir), 28, 3.0)


def spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile of daily spend per subscription."""
    return C.spend_quantiles(_series(spark, data_dir))


def spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-day spend forecast per subscription."""
    return C.spend_forecast(_series(spark, data_dir), 30)
