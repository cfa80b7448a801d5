"""Queries without exact SQL, checked against brute force on the smallest data set."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from govlake.operators import scans as scan_ops
from govlake.plans import activity, costs, scans
from tests.conftest import landed_dirs


def test_approx_viewers_within_the_error_bound(spark):
    data_dir = landed_dirs()[0]
    exact = {(r[0], r[1], r[2]): r[3] for r in activity.report_views_daily(spark, data_dir)
             .select("client", "activity_date", "ReportId", "viewers").collect()}
    approx = {(r[0], r[1], r[2]): r[3] for r in activity.approx_daily_viewers(spark, data_dir).collect()}
    assert approx.keys() == exact.keys()
    for key, e in exact.items():
        a = approx[key]
        assert a >= 0 and abs(a - e) <= 0.05 * e + 1 and (a == 0) == (e == 0)


def test_quantiles_within_the_rank_bound(spark):
    data_dir = landed_dirs()[0]
    series = defaultdict(list)
    for r in costs.spend_trend_7d(spark, data_dir).select("subscription_id", "day_cost").collect():
        series[r[0]].append(float(r[1]))
    got = {r["subscription_id"]: r for r in costs.spend_quantiles(spark, data_dir).collect()}
    assert got.keys() == series.keys()
    for sub, values in series.items():
        values.sort()
        n = len(values)
        assert got[sub]["days"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[sub][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_components_match_union_find(spark):
    data_dir = landed_dirs()[0]
    rows = spark.read.parquet(f"{data_dir}/scan_results.parquet")
    model = scan_ops.ScanModel(scan_ops.latest_snapshot_rows(rows))
    grants = model.workspace_grants().select("client", "objectID", "userID").distinct().collect()
    parent: dict[tuple, tuple] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_group = defaultdict(list)
    for client, group, user in grants:
        find((client, user))
        by_group[(client, group)].append((client, user))
    for members in by_group.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for node in list(parent):
        comps[find(node)].append(node)
    expected = {}
    for nodes in comps.values():
        smallest = min(u for _, u in nodes)
        for client, user in nodes:
            expected[(client, user)] = (smallest, len(nodes))
    got = {(r["client"], r["user_id"]): (r["component_id"], r["component_size"])
           for r in scans.workspace_user_components(spark, data_dir).collect()}
    assert got == expected


def test_forecast_covers_thirty_days_per_subscription(spark):
    data_dir = landed_dirs()[0]
    forecast = costs.spend_forecast(spark, data_dir)
    per_sub = forecast.groupBy("subscription_id").agg(F.count(F.lit(1)).alias("n"),
                                                      F.countDistinct("forecast_date").alias("d")).collect()
    assert per_sub and all(r["n"] == 30 and r["d"] == 30 for r in per_sub)
