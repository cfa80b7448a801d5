"""Reference SQL (DuckDB dialect) for the cost jobs, over the landed tables by name.

Written independently of the Spark code from the flat landed tables; tests
run both and compare.
"""

# Typed rows of each distinct cost response, positions resolved by column name.
_COST_ROWS = """
responses AS (SELECT DISTINCT ON (file_name, landed_at) * FROM cost_responses),
parsed AS (
  SELECT client, subscription_id, file_name, landed_at, try_cast(body AS JSON) AS doc FROM responses
),
with_rows AS (
  SELECT client, subscription_id, file_name, landed_at,
         json_extract_string(doc, '$.properties.columns[*].name') AS names,
         json_extract(doc, '$.properties.rows[*]') AS row_list
  FROM parsed WHERE json_type(doc, '$.properties.rows') = 'ARRAY'
),
cells AS (
  SELECT client, subscription_id, file_name, landed_at, names,
         from_json(unnest(row_list), '["VARCHAR"]') AS cell
  FROM with_rows
),
cost_rows AS (
  SELECT client, subscription_id, file_name, landed_at,
         CAST(try_strptime(cell[list_position(names, 'UsageDate')], '%Y%m%d') AS DATE) AS usage_date,
         cell[list_position(names, 'ResourceGroupName')] AS ResourceGroupName,
         cell[list_position(names, 'ResourceType')] AS ResourceType,
         cell[list_position(names, 'MeterCategory')] AS MeterCategory,
         cell[list_position(names, 'Currency')] AS Currency,
         try_cast(cell[list_position(names, 'Cost')] AS DECIMAL(20,6)) AS cost
  FROM cells
)"""

# Gold spend: per key, the rows of the newest response holding it, summed.
_HISTORY = _COST_ROWS + """,
keyed AS (
  SELECT *, lower(ResourceGroupName) AS resource_group FROM cost_rows
  WHERE usage_date IS NOT NULL AND cost IS NOT NULL
),
per_response AS (
  SELECT subscription_id, usage_date, resource_group, ResourceType, MeterCategory, landed_at, file_name,
         sum(cost) AS cost, min(client) AS client, min(Currency) AS Currency
  FROM keyed GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subscription_id, usage_date, resource_group, ResourceType, MeterCategory
                               ORDER BY landed_at DESC, file_name DESC) AS rn
  FROM per_response
),
history AS (
  SELECT client, subscription_id, usage_date, resource_group, ResourceType, MeterCategory, Currency,
         CAST(cost AS DECIMAL(30,6)) AS cost
  FROM ranked WHERE rn = 1
)"""

# Zero-filled daily spend per subscription.
_SERIES = _HISTORY + """,
per_day AS (SELECT subscription_id, usage_date AS day, sum(cost) AS day_cost FROM history GROUP BY ALL),
span AS (
  SELECT subscription_id, min(client) AS client, min(usage_date) AS first_day, max(usage_date) AS last_day
  FROM history GROUP BY subscription_id
),
calendar AS (
  SELECT client, subscription_id, first_day,
         CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM span
),
series AS (
  SELECT c.client, c.subscription_id, c.day, CAST(coalesce(p.day_cost, 0) AS DECIMAL(38,6)) AS day_cost,
         CAST(c.day - c.first_day AS INTEGER) AS day_index
  FROM calendar c LEFT JOIN per_day p ON p.subscription_id = c.subscription_id AND p.day = c.day
)"""

# Usage cost per group over the default range, copies of a record counted once.
_DAILY_COST = """
records AS (
  SELECT DISTINCT ON (record_id) * FROM usage_records
  WHERE usage_date BETWEEN DATE '2023-01-31' AND DATE '2024-01-30'
),
daily AS (
  SELECT min(client) AS client, subscription_id, usage_date, lower(ResourceGroupName) AS resource_group,
         ResourceType, MeterCategory, CAST(sum(Cost) AS DECIMAL(30,6)) AS cost, count(*) AS records
  FROM records GROUP BY subscription_id, usage_date, lower(ResourceGroupName), ResourceType, MeterCategory
)"""

# Cost tenants matched to registry names by the case-sensitive substring rule.
_MATCHES = """
cost_tenants AS (SELECT DISTINCT client FROM tenants WHERE service = 'cloud'),
pairs AS (
  SELECT t.client, r.name, r.subscription_id, r.enabled
  FROM subscription_registry r JOIN cost_tenants t
    ON contains(r.name, t.client) AND contains(r.name, 'sub')
),
matches AS (
  SELECT client, name, subscription_id, enabled, count(*) OVER (PARTITION BY name) > 1 AS ambiguous FROM pairs
)"""

SUBSCRIPTION_MATCH = f"WITH {_MATCHES} SELECT client, name, subscription_id, enabled, ambiguous FROM matches"

COST_BACKFILL_PLAN = f"""
WITH {_MATCHES},
subs AS (SELECT * FROM matches WHERE subscription_id IS NOT NULL),
historical AS (SELECT DISTINCT file_name FROM cost_responses WHERE contains(file_name, 'historical')),
done AS (
  SELECT DISTINCT s.subscription_id FROM subs s JOIN historical h ON contains(h.file_name, s.subscription_id)
)
SELECT s.client, s.name, s.subscription_id, string_split(s.subscription_id, '-')[-1] AS suffix,
       CASE WHEN d.subscription_id IS NULL THEN 'backfill' ELSE 'daily' END AS mode,
       CASE WHEN d.subscription_id IS NULL THEN DATE '2024-01-30' - 365 ELSE DATE '2024-01-30' - 1 END AS from_date,
       DATE '2024-01-30' - 1 AS to_date
FROM subs s LEFT JOIN done d ON d.subscription_id = s.subscription_id
"""

COST_ROWS = f"""
WITH {_COST_ROWS}
SELECT client, subscription_id, file_name, landed_at, usage_date, ResourceGroupName, ResourceType,
       MeterCategory, Currency, cost
FROM cost_rows
"""

COST_HISTORY_LOAD = f"WITH {_HISTORY} SELECT * FROM history"

DAILY_COST = f"""
WITH {_DAILY_COST}
SELECT client, subscription_id, usage_date, resource_group, ResourceType, MeterCategory, cost, records FROM daily
"""

COST_RECONCILIATION = f"""
WITH {_HISTORY}, {_DAILY_COST},
reported AS (SELECT subscription_id, usage_date, min(client) AS client_r, sum(cost) AS reported
             FROM history GROUP BY ALL),
computed AS (SELECT subscription_id, usage_date, min(client) AS client_c, sum(cost) AS computed
             FROM daily GROUP BY ALL)
SELECT CASE WHEN r.client_r IS NULL THEN c.client_c WHEN c.client_c IS NULL THEN r.client_r
            ELSE least(r.client_r, c.client_c) END AS client,
       coalesce(r.subscription_id, c.subscription_id) AS subscription_id,
       coalesce(r.usage_date, c.usage_date) AS usage_date,
       CAST(coalesce(r.reported, 0) AS DECIMAL(38,6)) AS reported,
       CAST(coalesce(c.computed, 0) AS DECIMAL(38,6)) AS computed,
       CAST(coalesce(r.reported, 0) - coalesce(c.computed, 0) AS DECIMAL(38,6)) AS difference,
       CASE WHEN r.client_r IS NOT NULL AND c.client_c IS NOT NULL THEN NULL
            WHEN c.client_c IS NULL THEN 'reported' ELSE 'computed' END AS only_in
FROM reported r FULL OUTER JOIN computed c
  ON r.subscription_id = c.subscription_id AND r.usage_date = c.usage_date
"""

SPEND_BY_TENANT_MONTH = f"""
WITH {_HISTORY}
SELECT client, Currency, CAST(date_trunc('month', usage_date) AS DATE) AS month,
       CAST(sum(cost) AS DECIMAL(38,6)) AS cost, count(DISTINCT subscription_id) AS subscriptions,
       count(DISTINCT usage_date) AS days
FROM history GROUP BY ALL
"""

SPEND_ROLLUP = f"""
WITH {_DAILY_COST}
SELECT client,
       CASE grouping(subscription_id, ResourceType, MeterCategory)
            WHEN 0 THEN 'sub_type_meter' WHEN 1 THEN 'sub_type' WHEN 3 THEN 'sub' ELSE 'client' END AS level,
       subscription_id, ResourceType, MeterCategory,
       CAST(sum(cost) AS DECIMAL(38,6)) AS cost, CAST(sum(records) AS BIGINT) AS records
FROM daily
GROUP BY GROUPING SETS ((client, subscription_id, ResourceType, MeterCategory),
                        (client, subscription_id, ResourceType), (client, subscription_id), (client))
"""

SPEND_TREND_7D = f"""
WITH {_SERIES}
SELECT client, subscription_id, day, day_cost,
       avg(CAST(day_cost AS DOUBLE)) OVER (PARTITION BY subscription_id ORDER BY day
                                           ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM series
"""

SPEND_ANOMALIES = f"""
WITH {_SERIES},
framed AS (
  SELECT *, list_sort(list(CAST(day_cost AS DOUBLE)) OVER (
              PARTITION BY subscription_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)) AS prior
  FROM series
),
scored AS (SELECT *, (prior[14] + prior[15]) / 2 AS baseline FROM framed WHERE day_index >= 28)
SELECT client, subscription_id, day, day_cost, baseline,
       CASE WHEN baseline <> 0 THEN CAST(day_cost AS DOUBLE) / baseline END AS ratio
FROM scored WHERE CAST(day_cost AS DOUBLE) > 3 * baseline AND day_cost > 0
"""
