"""Stored daily costs that follow newly landed usage records."""

from __future__ import annotations

import datetime as dt
import tempfile
from itertools import permutations

from govlake.operators import costs as C
from govlake.plans.lake import refresh_daily_cost
from govlake.sources.lake import file_names
from govlake.sources.tables import LANDED_SCHEMAS

FIRST, LAST = dt.date(2024, 1, 1), dt.date(2024, 1, 31)


def usage(spark, rows):
    """Records as (record id, day of January, resource group, cost)."""
    full = [(i, "t", "sub", None if day is None else dt.date(2024, 1, day), group, "vm", "hours", cost) for i, day, group, cost in rows]
    columns = "record_id bigint, client string, subscription_id string, usage_date date, ResourceGroupName string, ResourceType string, MeterCategory string, Cost double"
    return spark.createDataFrame(full, columns).selectExpr("* except (Cost)", "cast(Cost as decimal(20,6)) as Cost").to(
        spark.createDataFrame([], LANDED_SCHEMAS["usage_records"]).schema)


def test_any_order_of_landings_gives_the_result_of_a_full_run(spark):
    landings = [
        [(1, 1, "A", 1.5), (2, 1, "a", 2.0), (3, 2, None, 4.0), (4, None, "a", 9.0)],
        [(1, 1, "a", 1.5), (5, 1, "a", -0.5), (6, 3, "b", 1.0)],
        [(3, 2, None, 5.0), (None, 3, "b", 2.0), (7, 4, "b", None)],
    ]
    expected = sorted(map(str, C.daily_cost(usage(spark, sum(landings, [])), FIRST, LAST).collect()))
    for order in permutations(landings):
        root = tempfile.mkdtemp(prefix="govlake-costs-")
        for landing in order:
            totals = refresh_daily_cost(usage(spark, landing), root)
        assert sorted(map(str, totals.select(C.DAILY_COST_COLUMNS).collect())) == expected


def test_only_days_with_news_are_written_again(spark):
    root = tempfile.mkdtemp(prefix="govlake-costs-")
    refresh_daily_cost(usage(spark, [(1, 1, "a", 1.0), (2, 2, "a", 1.0)]), root)
    files = lambda day: file_names(spark, f"{root}/fact_usage_cost/usage_date=2024-01-0{day}")
    first, second = files(1), files(2)
    refresh_daily_cost(usage(spark, [(1, 1, "a", 1.0), (3, 2, "a", 1.0)]), root)
    assert files(1) == first and not files(2) & second
    second = files(2)
    assert refresh_daily_cost(usage(spark, [(3, 2, "a", 1.0)]), root).count() == 2 and files(2) == second
