"""Cloud-cost tables: subscription matching, landed cost responses, spend analytics.

Cost responses carry positional rows (``properties.rows``) whose positions are
named by ``properties.columns``; they are resolved by name, so a reordered
response still lands in the right columns. Money stays decimal end to end:
``decimal(20,6)`` per line and wider decimals for sums, so totals are exact.

Per-subscription series (trend, anomalies, quantiles, forecast) first reduce
to one row per subscription-day, so the per-subscription ordering runs over
days, never over raw cost lines, even for a subscription holding a large
share of all lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from govlake.functions.scalars import json_array, parse_document, subscription_suffix

SPEND_KEY = ["subscription_id", "usage_date", "resource_group", "ResourceType", "MeterCategory"]


def _substrings_of_length(text: Column, n: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
    return F.transform(starts, lambda p: F.substring(text, p, n))


def substrings_of_lengths(text: Column, lengths: list[int]) -> Column:
    """All distinct substrings of ``text`` whose length is one of ``lengths``."""
    parts = [_substrings_of_length(text, n) for n in lengths]
    return F.array_distinct(F.flatten(F.array(*parts)))


def containment_join(haystack: DataFrame, hay_col: str, needles: DataFrame, needle_col: str) -> DataFrame:
    """Pairs where ``needles[needle_col]`` is a substring of ``haystack[hay_col]`` (case-sensitive).

    Rather than a nested-loop join, each haystack string is expanded into its
    substrings of the lengths that needles actually have (a short list read
    from the needle side), and the pairs are found by an equi-join. Work grows
    linearly with both sides and neither side has to be broadcast.
    """
    lengths = sorted(r[0] for r in needles.select(F.length(needle_col).alias("n"))
                     .where(F.col("n").isNotNull()).distinct().collect())
    if lengths:
        expanded = haystack.withColumn("_part", F.explode(substrings_of_lengths(F.col(hay_col), lengths)))
    else:
        expanded = haystack.withColumn("_part", F.lit(None).cast("string"))
    return expanded.join(needles, expanded["_part"] == needles[needle_col]).drop("_part")


def subscription_match(tenants: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry subscriptions assigned to cost tenants by the name rule.

    A name matches a tenant when it contains the tenant code and ``sub``,
    case-sensitively. ``ambiguous`` marks names matching several tenants.
    """
    cost_tenants = tenants.where(F.col("service") == "cloud").select("client").distinct()
    candidates = registry.where(F.col("name").contains("sub"))
    matched = containment_join(candidates, "name", cost_tenants, "client")
    per_name = matched.groupBy("name").agg(F.countDistinct("client").alias("tenants"))
    return (matched.join(per_name, "name")
            .select("client", "name", "subscription_id", "enabled",
                    (F.col("tenants") > 1).alias("ambiguous")))


def cost_backfill_plan(matches: DataFrame, cost_responses: DataFrame, as_of: dt.date,
                       backfill_days: int = 365) -> DataFrame:
    """Per matched subscription: a 365-day backfill unless a historical response has landed."""
    subs = matches.where(F.col("subscription_id").isNotNull())
    historical = (cost_responses.select("file_name").where(F.col("file_name").contains("historical"))
                  .distinct())
    sub_ids = subs.select("subscription_id").distinct()
    done = containment_join(historical, "file_name", sub_ids, "subscription_id") \
        .select("subscription_id").distinct().withColumn("has_history", F.lit(True))
    as_of_col = F.lit(as_of).cast("date")
    planned = subs.join(done, "subscription_id", "left")
    backfill = F.col("has_history").isNull()
    return planned.select(
        "client", "name", "subscription_id",
        subscription_suffix("subscription_id").alias("suffix"),
        F.when(backfill, F.lit("backfill")).otherwise(F.lit("daily")).alias("mode"),
        F.when(backfill, F.date_sub(as_of_col, backfill_days))
        .otherwise(F.date_sub(as_of_col, 1)).alias("from_date"),
        F.date_sub(as_of_col, 1).alias("to_date"))


def distinct_responses(cost_responses: DataFrame) -> DataFrame:
    """Cost responses with copies (same file name and landing time) read once."""
    return cost_responses.dropDuplicates(["file_name", "landed_at"])


def cost_rows(cost_responses: DataFrame) -> DataFrame:
    """Typed rows of landed cost responses, positions resolved through ``properties.columns``.

    A value that cannot be converted becomes null and the row stays. Cost is
    rounded half-up to six decimals.
    """
    doc = parse_document("body")
    parsed = (distinct_responses(cost_responses)
              .select("client", "subscription_id", "file_name", "landed_at",
                      F.transform(json_array(doc, "$.properties.columns"),
                                  lambda c: F.try_variant_get(c, "$.name", "string")).alias("names"),
                      json_array(doc, "$.properties.rows").alias("rows")))
    exploded = parsed.select("client", "subscription_id", "file_name", "landed_at", "names",
                             F.explode("rows").alias("row"))
    cells = F.try_variant_get("row", "$", "array<variant>")

    def cell(name: str) -> Column:
        pos = F.array_position("names", F.lit(name))
        value = F.when(pos > 0, F.try_element_at(cells, pos.cast("int")))
        return F.try_variant_get(value, "$", "string")

    return exploded.select(
        "client", "subscription_id", "file_name", "landed_at",
        F.try_to_date(cell("UsageDate"), "yyyyMMdd").alias("usage_date"),
        cell("ResourceGroupName").alias("ResourceGroupName"),
        cell("ResourceType").alias("ResourceType"),
        cell("MeterCategory").alias("MeterCategory"),
        cell("Currency").alias("Currency"),
        cell("Cost").try_cast("decimal(20,6)").alias("cost"))


def spend_history(rows: DataFrame) -> DataFrame:
    """Gold daily spend: per key, the rows of the newest response holding it, summed.

    The key is (subscription, day, lower-cased resource group, resource type,
    meter category). Backfill and daily responses may overlap or restate a
    day; only the newest response containing a key counts for it. Rows
    without a day or cost are dropped. ``source_landed_at`` and
    ``source_file`` record the winning response.
    """
    keyed = (rows.where(F.col("usage_date").isNotNull() & F.col("cost").isNotNull())
             .withColumn("resource_group", F.lower("ResourceGroupName")))
    per_response = (keyed.groupBy(*SPEND_KEY, "landed_at", "file_name")
                    .agg(F.sum("cost").alias("cost"), F.min("client").alias("client"),
                         F.min("Currency").alias("Currency")))
    return resolve_newest(per_response)


def resolve_newest(candidates: DataFrame) -> DataFrame:
    """One row per spend key from the candidate with the latest (landed_at, file_name)."""
    order = F.struct("landed_at", "file_name")
    best = (candidates.groupBy(*SPEND_KEY)
            .agg(F.max_by(F.struct("client", "Currency", "cost", "landed_at", "file_name"), order).alias("b")))
    return best.select("b.client", *SPEND_KEY, "b.Currency",
                       F.col("b.cost").cast("decimal(30,6)").alias("cost"),
                       F.col("b.landed_at").alias("source_landed_at"),
                       F.col("b.file_name").alias("source_file"))


DAILY_COST_COLUMNS = ["client", *SPEND_KEY, "cost", "records"]


def usage_cost_records(usage: DataFrame) -> DataFrame:
    """Usage records, each once: rows that share a record id and spend key are one.

    Copies collapse in any order and number to the same row, also when some were
    collapsed before.
    """
    return (usage.select("client", "subscription_id", "usage_date",
                         F.lower("ResourceGroupName").alias("resource_group"),
                         "ResourceType", "MeterCategory", "record_id", "Cost")
            .groupBy(*SPEND_KEY, "record_id")
            .agg(F.min("client").alias("client"), F.max("Cost").alias("Cost")))


def record_totals(records: DataFrame) -> DataFrame:
    """Cost and number of ``usage_cost_records`` for each spend key."""
    return (records.groupBy(*SPEND_KEY)
            .agg(F.min("client").alias("client"),
                 F.sum("Cost").cast("decimal(30,6)").alias("cost"),
                 F.count("record_id").alias("records"))
            .select(*DAILY_COST_COLUMNS))


def daily_cost(usage: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Exact usage cost per subscription, day, resource group, type and meter in a date range.

    Rows sharing a record id are one record. Copies collapse by key and record
    id, which spreads the records of a busy key over all tasks; the sums then
    combine before their own shuffle.
    """
    return record_totals(usage_cost_records(usage.where(F.col("usage_date").between(F.lit(from_date), F.lit(to_date)))))


def cost_reconciliation(history: DataFrame, usage_cost: DataFrame) -> DataFrame:
    """Reported (cost responses) against computed (usage records) spend per subscription and day."""
    key = ["subscription_id", "usage_date"]
    reported = (history.groupBy(*key)
                .agg(F.min("client").alias("client_r"), F.sum("cost").alias("reported")))
    computed = (usage_cost.groupBy(*key)
                .agg(F.min("client").alias("client_c"), F.sum("cost").alias("computed")))
    both = reported.join(computed, key, "full_outer")
    zero = F.lit(0).cast("decimal(38,6)")
    rep = F.coalesce(F.col("reported").cast("decimal(38,6)"), zero)
    comp = F.coalesce(F.col("computed").cast("decimal(38,6)"), zero)
    client = (F.when(F.col("client_r").isNull(), F.col("client_c"))
              .when(F.col("client_c").isNull(), F.col("client_r"))
              .otherwise(F.least("client_r", "client_c")))
    both_present = F.col("client_r").isNotNull() & F.col("client_c").isNotNull()
    only_in = F.when(both_present, F.lit(None).cast("string")).otherwise(
        F.when(F.col("client_c").isNull(), F.lit("reported")).otherwise(F.lit("computed")))
    return both.select(client.alias("client"), *key, rep.alias("reported"), comp.alias("computed"),
                       (rep - comp).cast("decimal(38,6)").alias("difference"), only_in.alias("only_in"))


def spend_by_tenant_month(history: DataFrame) -> DataFrame:
    """Spend per tenant, currency and calendar month; currencies never mix."""
    return (history.withColumn("month", F.trunc("usage_date", "month"))
            .groupBy("client", "Currency", "month")
            .agg(F.sum("cost").cast("decimal(38,6)").alias("cost"),
                 F.countDistinct("subscription_id").alias("subscriptions"),
                 F.countDistinct("usage_date").alias("days")))


def resource_group_trend(history: DataFrame) -> DataFrame:
    """Monthly spend per resource group and currency, with its change from the month before.

    A group's months run from its first one with spend to the latest in which its
    tenant has any in that currency. Months without spend cost 0: each row fills
    the months up to the group's next row.
    """
    group = ["client", "Currency", "resource_group"]
    monthly = (history.groupBy(*group, F.trunc("usage_date", "month").alias("month"))
               .agg(F.sum("cost").cast("decimal(38,6)").alias("cost")))
    latest = (history.groupBy(F.col("client").alias("_client"), F.col("Currency").alias("_currency"))
              .agg(F.trunc(F.max("usage_date"), "month").alias("latest")))
    in_order = Window.partitionBy(*group).orderBy("month")
    until = F.coalesce(F.add_months("next_month", -1), F.col("latest"))
    filled = (monthly.withColumn("next_month", F.lead("month").over(in_order))
              .join(latest, F.col("client").eqNullSafe(F.col("_client")) & F.col("Currency").eqNullSafe(F.col("_currency")))
              .select(*group, "cost", F.posexplode(F.sequence(F.col("month"), until, F.expr("INTERVAL 1 MONTH"))).alias("gap", "month"))
              .withColumn("cost", F.when(F.col("gap") == 0, F.col("cost")).otherwise(F.lit(0).cast("decimal(38,6)"))))
    change = (F.col("cost") - F.col("previous_cost")).cast("decimal(38,6)")
    return (filled.withColumn("previous_cost", F.lag("cost").over(in_order))
            .select(*group, "month", "cost", "previous_cost", change.alias("change"),
                    F.when(F.col("previous_cost") > 0, change.cast("double") / F.col("previous_cost").cast("double"))
                    .alias("change_ratio")))


# Names of the rollup levels, keyed by the grouping id over
# (client, subscription_id, ResourceType, MeterCategory).
ROLLUP_LEVELS = {0: "sub_type_meter", 1: "sub_type", 3: "sub", 7: "client"}


def spend_rollup(usage_cost: DataFrame) -> DataFrame:
    """Spend totals with subtotals per subscription, resource type and meter, per tenant."""
    rolled = (usage_cost.rollup("client", "subscription_id", "ResourceType", "MeterCategory")
              .agg(F.sum("cost").cast("decimal(38,6)").alias("cost"),
                   F.sum("records").cast("bigint").alias("records"),
                   F.grouping_id().alias("gid")))
    level = F.element_at(F.create_map(*[x for k, v in ROLLUP_LEVELS.items()
                                        for x in (F.lit(k), F.lit(v))]), F.col("gid").cast("int"))
    return (rolled.where(F.col("gid").isin(list(ROLLUP_LEVELS)))
            .select("client", level.alias("level"), "subscription_id", "ResourceType",
                    "MeterCategory", "cost", "records"))


def daily_series(history: DataFrame) -> DataFrame:
    """Zero-filled daily spend per subscription from its first to its last day.

    Output: client (smallest of the subscription), subscription_id, day,
    day_cost decimal(38,6), day_index (0 on the first day).
    """
    per_day = (history.groupBy("subscription_id", F.col("usage_date").alias("day"))
               .agg(F.sum("cost").cast("decimal(38,6)").alias("day_cost")))
    span = (history.groupBy("subscription_id")
            .agg(F.min("client").alias("client"), F.min("usage_date").alias("first_day"),
                 F.max("usage_date").alias("last_day")))
    calendar = span.select("client", "subscription_id", "first_day",
                           F.explode(F.sequence("first_day", "last_day")).alias("day"))
    zero = F.lit(0).cast("decimal(38,6)")
    return (calendar.join(per_day, ["subscription_id", "day"], "left")
            .select("client", "subscription_id", "day",
                    F.coalesce("day_cost", zero).alias("day_cost"),
                    F.datediff("day", "first_day").alias("day_index")))


def spend_trend(series: DataFrame, days: int = 7) -> DataFrame:
    """Daily spend with its trailing average over the day and the ``days - 1`` before it."""
    w = Window.partitionBy("subscription_id").orderBy("day_index").rowsBetween(-(days - 1), 0)
    return series.select("client", "subscription_id", "day", "day_cost",
                         F.avg(F.col("day_cost").cast("double")).over(w).alias("avg_7d"))


def spend_anomalies(series: DataFrame, baseline_days: int = 28, factor: float = 3.0) -> DataFrame:
    """Subscription days whose spend exceeds ``factor`` times the median of the previous days."""
    w = Window.partitionBy("subscription_id").orderBy("day_index").rowsBetween(-baseline_days, -1)
    half = baseline_days // 2
    with_base = (series
                 .withColumn("prior", F.array_sort(F.collect_list(F.col("day_cost").cast("double")).over(w)))
                 .where(F.col("day_index") >= baseline_days)
                 .withColumn("baseline", (F.element_at("prior", half) + F.element_at("prior", half + 1)) / 2))
    cost = F.col("day_cost").cast("double")
    return (with_base.where((cost > F.lit(factor) * F.col("baseline")) & (F.col("day_cost") > 0))
            .select("client", "subscription_id", "day", "day_cost", "baseline",
                    F.when(F.col("baseline") != 0, cost / F.col("baseline")).alias("ratio")))


def spend_quantiles(series: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of daily spend per subscription, from a bounded-size sketch.

    ``percentile_approx`` keeps a fixed-size summary per group, with rank
    error at most 1/``accuracy`` of the series length.
    """
    q = F.percentile_approx(F.col("day_cost").cast("double"), [0.5, 0.95], accuracy)
    return (series.groupBy("client", "subscription_id")
            .agg(q.alias("q"), F.count(F.lit(1)).alias("days"))
            .select("client", "subscription_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    "days"))


def spend_forecast(series: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Forecast daily spend for ``horizon_days`` after each subscription's last day.

    Model: a least-squares linear trend over the whole zero-filled series plus a day-of-week offset (the mean residual of that
    weekday). Fitting uses only per-subscription sums, so it is a pair of
    ordinary aggregations with no per-group Python.
    """
    last = series.groupBy("subscription_id").agg(F.max("day_index").alias("last_index"),
                                                 F.max("day").alias("last_day"))
    recent = (series.join(last, "subscription_id")
              .withColumn("t", (F.col("day_index") - F.col("last_index")).cast("double"))
              .withColumn("y", F.col("day_cost").cast("double")))
    sums = (recent.groupBy("client", "subscription_id", "last_day")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
                 F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty")))
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    fit = (sums.withColumn("slope", slope)
           .withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n")))
    residuals = (recent.join(fit.select("subscription_id", "slope", "intercept"), "subscription_id")
                 .withColumn("dow", F.dayofweek("day"))
                 .groupBy("subscription_id", "dow")
                 .agg(F.avg(F.col("y") - (F.col("intercept") + F.col("slope") * F.col("t"))).alias("offset")))
    future = fit.select("client", "subscription_id", "last_day", "slope", "intercept", "n",
                        F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("step"))
    future = (future.withColumn("forecast_date", F.date_add("last_day", F.col("step")))
              .withColumn("dow", F.dayofweek("forecast_date")))
    return (future.join(residuals, ["subscription_id", "dow"], "left")
            .select("client", "subscription_id", "forecast_date",
                    (F.col("intercept") + F.col("slope") * F.col("step")
                     + F.coalesce("offset", F.lit(0.0))).alias("forecast_cost"),
                    F.col("slope").alias("trend_per_day"),
                    F.col("n").alias("history_days")))
