"""Reference SQL (DuckDB) for jobs that join listings, directory, licences and prices."""

from __future__ import annotations

from govlake.plans.activity_sql import ACTIVITY_DAY_EXTRACT, INCREMENTAL_ACTIVITIES
from govlake.plans.costs_sql import COST_HISTORY_LOAD
from govlake.plans.directory_sql import DIRECTORY_SNAPSHOT_LOAD, LICENCE_COUNTS_BY_SKU, WORKSPACE_SNAPSHOT_LOAD
from govlake.plans.scans_sql import GOLD_DIM_USERS, GOLD_FACT_USER_ACCESS, OBJECT_DIMENSIONS, SCAN_WORKSPACES, SCANNED_DATASETS, USER_ACCESS, WORKSPACE_CONTENT

DEPARTMENT_ADOPTION = f"""
WITH people AS (
  SELECT DISTINCT client, department, id, lower(userPrincipalName) AS login FROM ({DIRECTORY_SNAPSHOT_LOAD})
  JOIN (SELECT client, max(snapshot_date) AS snapshot_date FROM directory_pages GROUP BY client) USING (client, snapshot_date)
  WHERE id IS NOT NULL),
views AS (SELECT client, lower(UserId) AS login FROM ({ACTIVITY_DAY_EXTRACT})),
viewed AS (
  SELECT client, department, count(*) AS views
  FROM (SELECT DISTINCT client, department, login FROM people) JOIN views USING (client, login) GROUP BY ALL)
SELECT p.client, p.department, count(DISTINCT p.id) AS people,
  count(DISTINCT p.id) FILTER (WHERE EXISTS (SELECT 1 FROM views v WHERE v.client = p.client AND v.login = p.login)) AS viewers,
  coalesce(any_value(v.views), 0) AS views, viewers / people AS viewer_share
FROM people p LEFT JOIN viewed v ON v.client = p.client AND v.department IS NOT DISTINCT FROM p.department
GROUP BY p.client, p.department
"""

SCAN_COVERAGE = f"""
WITH scanned AS (SELECT DISTINCT client, snapshot_date, workspace_id FROM ({SCAN_WORKSPACES}) WHERE workspace_id IS NOT NULL)
SELECT l.client, l.snapshot_date, l.id AS workspace_id, min(l.state) AS state,
  (l.client, l.snapshot_date) IN (SELECT (client, snapshot_date) FROM scanned) AS day_scanned
FROM ({WORKSPACE_SNAPSHOT_LOAD}) l
WHERE l.id IS NOT NULL AND (l.client, l.snapshot_date, l.id) NOT IN (SELECT (client, snapshot_date, workspace_id) FROM scanned)
GROUP BY l.client, l.snapshot_date, l.id
"""

LICENCE_COST_ALLOCATION = f"""
WITH held AS ({LICENCE_COUNTS_BY_SKU}),
in_force AS (
  SELECT h.client, h.snapshot_date, h.sku_part_number, p.currency, h.users, p.monthly_price
  FROM held h JOIN sku_prices p ON p.skuPartNumber = h.sku_part_number AND p.valid_from <= h.snapshot_date
  QUALIFY row_number() OVER (PARTITION BY h.client, h.snapshot_date, h.sku_part_number, p.currency
                             ORDER BY p.valid_from DESC, p.landed_at DESC) = 1)
SELECT client, snapshot_date, sku_part_number, currency, users, monthly_price,
  CAST(users * monthly_price AS DECIMAL(38, 6)) AS monthly_cost FROM in_force
UNION ALL
SELECT client, snapshot_date, sku_part_number, NULL, users, NULL, NULL
FROM held ANTI JOIN in_force USING (client, snapshot_date, sku_part_number)
"""

_LISTED = WORKSPACE_SNAPSHOT_LOAD
WORKSPACE_CAPACITY_MOVES = f"""
WITH daily AS (
  SELECT client, id, snapshot_date, capacityId FROM (
    SELECT * FROM ({_LISTED}) UNION ALL SELECT * FROM ({_LISTED.replace("workspace_pages", "workspace_archive_pages")}))
  WHERE id IS NOT NULL AND capacityId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY client, id, snapshot_date ORDER BY page_no DESC, capacityId DESC) = 1)
SELECT client, id AS workspace_id, lag(capacityId) OVER w AS from_capacity, capacityId AS to_capacity,
  lag(snapshot_date) OVER w AS last_day_before, snapshot_date AS first_day_after
FROM daily WINDOW w AS (PARTITION BY client, id ORDER BY snapshot_date)
QUALIFY from_capacity <> to_capacity
"""

SPEND_BY_RESOURCE_GROUP_TREND = f"""
WITH spend AS (SELECT client, Currency, resource_group, date_trunc('month', usage_date)::DATE AS month, cost FROM ({COST_HISTORY_LOAD})),
groups AS (SELECT client, Currency, resource_group, min(month) AS first_month FROM spend GROUP BY ALL),
months AS (
  SELECT g.*, unnest(generate_series(g.first_month, (SELECT max(month) FROM spend s
    WHERE s.client = g.client AND s.Currency IS NOT DISTINCT FROM g.Currency), INTERVAL 1 MONTH))::DATE AS month FROM groups g),
filled AS (
  SELECT m.client, m.Currency, m.resource_group, m.month, coalesce(sum(s.cost), 0) AS cost
  FROM months m LEFT JOIN spend s ON s.client = m.client AND s.month = m.month
    AND s.Currency IS NOT DISTINCT FROM m.Currency AND s.resource_group IS NOT DISTINCT FROM m.resource_group
  GROUP BY ALL)
SELECT client, Currency, resource_group, month, cost, lag(cost) OVER w AS previous_cost, cost - previous_cost AS change,
  CASE WHEN previous_cost > 0 THEN change::DOUBLE / previous_cost::DOUBLE END AS change_ratio
FROM filled WINDOW w AS (PARTITION BY client, Currency, resource_group ORDER BY month)
"""

_DAYS = """
SELECT client, snapshot_date, lag(snapshot_date) OVER w AS before, row_number() OVER w AS day_no
FROM (SELECT DISTINCT client, snapshot_date FROM scan_results) WINDOW w AS (PARTITION BY client ORDER BY snapshot_date)
"""

REPORT_OWNER_CHANGES = f"""
WITH owners AS (
  SELECT client, snapshot_date, objectID AS report_id, userID AS user_id FROM ({USER_ACCESS})
  WHERE objectType = 'report' AND accessType = 'Owner' AND objectID IS NOT NULL),
days AS ({_DAYS}),
content AS (SELECT DISTINCT client, snapshot_date, objectID AS report_id FROM ({WORKSPACE_CONTENT}) WHERE objectType = 'report'),
changes AS (
  SELECT o.client, o.snapshot_date, o.report_id, o.user_id, 'gained' AS change FROM owners o JOIN days d USING (client, snapshot_date)
  WHERE d.before IS NOT NULL AND NOT EXISTS (SELECT 1 FROM owners p WHERE p.client = o.client AND p.snapshot_date = d.before
    AND p.report_id = o.report_id AND p.user_id = o.user_id)
  UNION ALL
  SELECT o.client, d.snapshot_date, o.report_id, o.user_id, 'lost' FROM owners o JOIN days d ON d.client = o.client AND d.before = o.snapshot_date
  WHERE NOT EXISTS (SELECT 1 FROM owners p WHERE p.client = o.client AND p.snapshot_date = d.snapshot_date
    AND p.report_id = o.report_id AND p.user_id = o.user_id))
SELECT c.client, c.snapshot_date, c.report_id, c.user_id, c.change,
  (SELECT count(*) FROM owners o WHERE o.client = c.client AND o.snapshot_date = c.snapshot_date AND o.report_id = c.report_id) AS owners_left,
  EXISTS (SELECT 1 FROM content t WHERE t.client = c.client AND t.snapshot_date = c.snapshot_date AND t.report_id = c.report_id) AS report_present
FROM changes c
"""

OBJECT_HISTORY = f"""
WITH days AS ({_DAYS}),
runs AS (
  SELECT v.client, collection, object_id, attributes, v.snapshot_date, day_no, day_no - row_number() OVER (
    PARTITION BY v.client, collection, object_id, list_sort(map_entries(attributes)::VARCHAR[]) ORDER BY day_no) AS run
  FROM (SELECT * FROM ({OBJECT_DIMENSIONS}) WHERE object_id IS NOT NULL) v JOIN days USING (client, snapshot_date))
SELECT client, collection, object_id, any_value(attributes) AS attributes, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to,
  max(day_no) = any_value(last_no) AS is_current
FROM runs JOIN (SELECT client, max(day_no) AS last_no FROM days GROUP BY client) USING (client)
GROUP BY client, collection, object_id, list_sort(map_entries(attributes)::VARCHAR[]), run
"""

DATASOURCE_EXPOSURE = f"""
WITH {SCANNED_DATASETS},
uses AS (SELECT DISTINCT client, dataset_id, datasource_id FROM dataset_sources WHERE dataset_id IS NOT NULL AND datasource_id IS NOT NULL),
access AS (SELECT a.* FROM user_access a JOIN latest l ON l.client = a.client AND l.latest_day = a.snapshot_date),
homes AS (SELECT client, collection, object_id, workspace_id FROM latest_elements),
reports AS (SELECT client, report_id, dataset_ref FROM lineage_reports),
reached AS (
  SELECT u.client, a.userID AS user_id, u.dataset_id, false AS ws FROM uses u JOIN access a ON a.client = u.client AND a.objectID = u.dataset_id AND a.objectType = 'dataset'
  UNION ALL
  SELECT u.client, a.userID, u.dataset_id, false FROM uses u JOIN reports r ON r.client = u.client AND r.dataset_ref = u.dataset_id
  JOIN access a ON a.client = u.client AND a.objectID = r.report_id AND a.objectType = 'report'
  UNION ALL
  SELECT u.client, a.userID, u.dataset_id, true FROM uses u JOIN homes h ON h.client = u.client AND h.object_id = u.dataset_id AND h.collection = 'datasets'
  JOIN access a ON a.client = u.client AND a.objectID = h.workspace_id AND a.objectType = 'workspace'
  UNION ALL
  SELECT u.client, a.userID, u.dataset_id, true FROM uses u JOIN reports r ON r.client = u.client AND r.dataset_ref = u.dataset_id
  JOIN homes h ON h.client = u.client AND h.object_id = r.report_id AND h.collection = 'reports'
  JOIN access a ON a.client = u.client AND a.objectID = h.workspace_id AND a.objectType = 'workspace')
SELECT u.client, u.datasource_id, r.user_id, any_value(t.datasource_type) AS datasource_type, count(DISTINCT u.dataset_id) AS datasets, bool_or(r.ws) AS via_workspace
FROM uses u JOIN reached r ON r.client = u.client AND r.dataset_id = u.dataset_id JOIN latest l ON l.client = u.client
LEFT JOIN source_types t ON t.client = u.client AND t.snapshot_date = l.latest_day AND t.datasource_id = u.datasource_id
GROUP BY u.client, u.datasource_id, r.user_id
"""

SCHEMA_DRIFT = f"""
WITH w AS MATERIALIZED (SELECT client, snapshot_date, workspace_json::JSON AS o FROM ({SCAN_WORKSPACES}) WHERE json_type(workspace_json::JSON) = 'OBJECT'),
lists AS (SELECT client, snapshot_date, k AS collection, o -> k AS items FROM (SELECT *, unnest(json_keys(o)) AS k FROM w) WHERE json_type(o -> k) = 'ARRAY'),
documents AS (
  SELECT client, snapshot_date, NULL AS collection, o FROM w
  UNION ALL SELECT client, snapshot_date, collection, unnest(json_extract(items, '$[*]')) FROM lists),
found AS MATERIALIZED (
  SELECT client, snapshot_date, collection, member, CASE json_type(o -> member) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
    WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type, count(*) AS documents
  FROM (SELECT *, unnest(json_keys(o)) AS member FROM documents WHERE json_type(o) = 'OBJECT') GROUP BY ALL),
days AS ({_DAYS}),
changes AS (
  SELECT f.client, d.snapshot_date, d.before AS other, f.collection, member, json_type, 'appeared' AS change, documents
  FROM found f JOIN days d USING (client, snapshot_date) WHERE d.before IS NOT NULL
  UNION ALL
  SELECT f.client, d.snapshot_date, d.snapshot_date, f.collection, member, json_type, 'vanished', documents
  FROM found f JOIN days d ON d.client = f.client AND d.before = f.snapshot_date)
SELECT client, snapshot_date, collection, member, json_type, change, documents FROM changes c
WHERE NOT EXISTS (SELECT 1 FROM found f WHERE f.client = c.client AND f.snapshot_date = c.other AND f.collection IS NOT DISTINCT FROM c.collection
  AND f.member = c.member AND f.json_type = c.json_type)
"""

_WINNING_COSTS = COST_HISTORY_LOAD.replace("CAST(cost AS DECIMAL(30,6)) AS cost", "landed_at")
TABLE_FRESHNESS = f"""
WITH rows AS (
  SELECT 'dim_users' AS table_name, client, first_loaded AS dwh_date FROM ({GOLD_DIM_USERS})
  UNION ALL SELECT 'fact_user_access', client, first_loaded FROM ({GOLD_FACT_USER_ACCESS})
  UNION ALL SELECT 'dim_workspaces', client, min(snapshot_date) FROM ({WORKSPACE_SNAPSHOT_LOAD}) GROUP BY client, id
  UNION ALL SELECT 'dim_' || collection, client, min(snapshot_date) FROM ({OBJECT_DIMENSIONS}) WHERE collection IN ('reports', 'datasets') GROUP BY client, collection, object_id
  UNION ALL SELECT 'fact_workspace_content', client, min(snapshot_date) FROM ({WORKSPACE_CONTENT}) GROUP BY client, workspaceID, objectID, objectType
  UNION ALL SELECT 'fact_activities', client, first_landed_at::DATE FROM ({INCREMENTAL_ACTIVITIES})
  UNION ALL SELECT 'fact_cloud_spend', client, landed_at::DATE FROM ({_WINNING_COSTS})),
spans AS (SELECT table_name, client, count(*) AS rows, min(dwh_date) AS first_load, max(dwh_date) AS last_load FROM rows GROUP BY ALL)
SELECT *, CAST(max(last_load) OVER (PARTITION BY table_name) - last_load AS INTEGER) AS days_behind FROM spans
"""
