"""Reference SQL (DuckDB dialect) for listing, directory and licence jobs.

Written independently of the Spark code from the landed tables; tests run
both and compare.
"""


def _counted(table: str) -> str:
    """Counted page rows of a paged listing table: latest landing of each page slot that holds a value list."""
    return f"""
{table}_valid AS (
  SELECT DISTINCT client, snapshot_date, page_no, landed_at, body FROM {table}
  WHERE json_type(try_cast(body AS JSON), '$.value') = 'ARRAY'
),
{table}_latest AS (
  SELECT client, snapshot_date, page_no, max(landed_at) AS landed_at FROM {table}_valid GROUP BY ALL
),
{table}_counted AS (
  SELECT v.* FROM {table}_valid v JOIN {table}_latest l
    ON v.client = l.client AND v.snapshot_date = l.snapshot_date AND v.page_no = l.page_no
   AND v.landed_at = l.landed_at
)"""


_WORKSPACES = _counted("workspace_pages") + """,
ws_items AS (
  SELECT client, snapshot_date, page_no, unnest(json_extract(body, '$.value[*]')) AS w FROM workspace_pages_counted
),
workspaces AS (
  SELECT client, snapshot_date, page_no, w->>'id' AS id, w->>'name' AS name, w->>'type' AS type,
         w->>'state' AS state, w->>'capacityId' AS capacityId, w->>'description' AS description,
         try_cast(w->>'isReadOnly' AS BOOLEAN) AS isReadOnly,
         try_cast(w->>'isOnDedicatedCapacity' AS BOOLEAN) AS isOnDedicatedCapacity
  FROM ws_items
)"""

_DIRECTORY = _counted("directory_pages") + """,
dir_items AS (
  SELECT client, snapshot_date, page_no, unnest(json_extract(body, '$.value[*]')) AS u FROM directory_pages_counted
),
directory AS (
  SELECT client, snapshot_date, page_no, u->>'id' AS id, u->>'displayName' AS displayName,
         u->>'userPrincipalName' AS userPrincipalName, u->>'mail' AS mail,
         try_cast(u->>'accountEnabled' AS BOOLEAN) AS accountEnabled,
         u->>'jobTitle' AS jobTitle, u->>'department' AS department
  FROM dir_items
)"""

_LICENCES = """
lic_ok AS (
  SELECT * FROM license_responses
  WHERE status_code = 200 AND json_type(try_cast(body AS JSON), '$.value') = 'ARRAY'
),
lic_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY client, snapshot_date, user_id ORDER BY landed_at DESC, body DESC) AS rn
  FROM lic_ok
),
licences AS (
  SELECT client, snapshot_date, user_id,
         list_filter(json_extract_string(body, '$.value[*].skuId'), lambda x: x IS NOT NULL) AS sku_ids,
         list_filter(json_extract_string(body, '$.value[*].skuPartNumber'), lambda x: x IS NOT NULL) AS sku_part_numbers,
         CAST(json_array_length(body, '$.value') AS INTEGER) AS license_count
  FROM lic_ranked WHERE rn = 1
)"""

WORKSPACE_SNAPSHOT_LOAD = f"WITH {_WORKSPACES} SELECT * FROM workspaces"

WORKSPACE_INVENTORY_CURRENT = f"""
WITH {_WORKSPACES},
listed AS (SELECT * FROM workspaces WHERE id IS NOT NULL),
picked AS (
  SELECT *, row_number() OVER (PARTITION BY client, id ORDER BY snapshot_date DESC, page_no DESC) AS rn FROM listed
),
spans AS (SELECT client, id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen FROM listed GROUP BY ALL),
client_latest AS (SELECT client, max(snapshot_date) AS latest FROM workspace_pages GROUP BY client)
SELECT p.client, p.id, p.name, p.type, p.state, p.capacityId, s.first_seen, s.last_seen,
       s.last_seen = c.latest AS listed_latest
FROM picked p JOIN spans s ON s.client = p.client AND s.id = p.id
LEFT JOIN client_latest c ON c.client = p.client
WHERE p.rn = 1
"""

SCAN_BATCHES = f"""
WITH {_counted("workspace_pages")},
ids AS (
  SELECT client, snapshot_date, page_no,
         unnest(json_extract_string(body, '$.value[*].id')) AS workspace_id,
         generate_subscripts(json_extract_string(body, '$.value[*].id'), 1) AS pos
  FROM workspace_pages_counted
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY client, snapshot_date ORDER BY page_no, pos) AS n
  FROM ids WHERE workspace_id IS NOT NULL
)
SELECT client, snapshot_date, CAST((n - 1) // 100 AS INTEGER) AS batch_no,
       list(workspace_id ORDER BY n) AS workspace_ids, CAST(count(*) AS INTEGER) AS batch_size
FROM numbered GROUP BY client, snapshot_date, (n - 1) // 100
"""

DIRECTORY_SNAPSHOT_LOAD = f"WITH {_DIRECTORY} SELECT * FROM directory"

LICENSE_SNAPSHOT_LOAD = f"WITH {_LICENCES} SELECT * FROM licences"

LICENCE_COUNTS_BY_SKU = f"""
WITH {_LICENCES},
held AS (SELECT client, snapshot_date, user_id, unnest(list_distinct(sku_part_numbers)) AS sku_part_number FROM licences)
SELECT client, snapshot_date, sku_part_number, count(DISTINCT user_id) AS users FROM held GROUP BY ALL
"""

LICENCE_CHANGES = f"""
WITH {_LICENCES},
days AS (SELECT DISTINCT client, snapshot_date FROM license_responses),
pairs AS (
  SELECT client, snapshot_date AS day, lag(snapshot_date) OVER (PARTITION BY client ORDER BY snapshot_date) AS prev_day
  FROM days
),
both_days AS (
  SELECT p.client, p.day, c.user_id, c.sku_part_numbers AS now, b.sku_part_numbers AS before
  FROM pairs p
  JOIN licences c ON c.client = p.client AND c.snapshot_date = p.day
  JOIN licences b ON b.client = p.client AND b.snapshot_date = p.prev_day AND b.user_id = c.user_id
),
assigned AS (
  SELECT client, day, user_id, unnest(list_distinct(list_filter(now, lambda x: NOT list_contains(before, x)))) AS sku
  FROM both_days
),
removed AS (
  SELECT client, day, user_id, unnest(list_distinct(list_filter(before, lambda x: NOT list_contains(now, x)))) AS sku
  FROM both_days
)
SELECT client, day AS snapshot_date, user_id, sku AS sku_part_number, 'assigned' AS change FROM assigned
UNION ALL
SELECT client, day AS snapshot_date, user_id, sku AS sku_part_number, 'removed' AS change FROM removed
"""

IDLE_LICENCES = f"""
WITH {_LICENCES}, {_DIRECTORY},
latest AS (SELECT client, max(snapshot_date) AS latest_day FROM license_responses GROUP BY client),
licensed AS (
  SELECT l.* FROM licences l JOIN latest t ON t.client = l.client AND t.latest_day = l.snapshot_date
  WHERE l.license_count >= 1
),
enabled AS (
  SELECT d.client, d.id AS user_id, min(d.userPrincipalName) AS user_principal_name
  FROM directory d JOIN latest t ON t.client = d.client AND t.latest_day = d.snapshot_date
  GROUP BY d.client, d.id
  HAVING NOT coalesce(bool_or(d.accountEnabled = false), false)
),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY client, Id
           ORDER BY landed_at, activity_date NULLS FIRST, CreationTime NULLS FIRST, Activity NULLS FIRST,
                    UserId NULLS FIRST, ReportId NULLS FIRST, WorkspaceId NULLS FIRST, IsSuccess NULLS FIRST) AS rn
  FROM activity_events WHERE Id IS NOT NULL
),
events AS (SELECT client, lower(UserId) AS login, activity_date FROM ranked WHERE rn = 1),
candidates AS (
  SELECT l.client, l.user_id, e.user_principal_name, l.sku_part_numbers, t.latest_day
  FROM licensed l JOIN enabled e ON e.client = l.client AND e.user_id = l.user_id
  JOIN latest t ON t.client = l.client
)
SELECT c.client, c.user_id, c.user_principal_name, list_sort(list_distinct(c.sku_part_numbers)) AS sku_part_numbers,
       max(ev.activity_date) AS last_activity_date
FROM candidates c LEFT JOIN events ev ON ev.client = c.client AND ev.login = lower(c.user_principal_name)
GROUP BY c.client, c.user_id, c.user_principal_name, c.sku_part_numbers, c.latest_day
HAVING count(*) FILTER (WHERE ev.activity_date BETWEEN c.latest_day - 28 AND c.latest_day) = 0
"""

CAPACITY_VIEW_LOAD = f"""
WITH {_WORKSPACES},
latest AS (SELECT client, file_name, max(landed_at) AS landed_at FROM activity_events GROUP BY client, file_name),
views AS (
  SELECT e.* FROM activity_events e JOIN latest l
    ON e.client = l.client AND e.file_name = l.file_name AND e.landed_at = l.landed_at
  WHERE e.Activity = 'ViewReport' AND try_cast(e.CreationTime AS TIMESTAMP) IS NOT NULL
    AND CAST(try_cast(e.CreationTime AS TIMESTAMP) AS DATE) = e.activity_date
),
listed AS (
  SELECT client, id, snapshot_date, arg_max(capacityId, page_no) AS capacity_id
  FROM workspaces WHERE id IS NOT NULL GROUP BY client, id, snapshot_date
),
view_days AS (SELECT DISTINCT client, WorkspaceId, activity_date FROM views),
resolved AS (
  SELECT v.client, v.WorkspaceId, v.activity_date,
         CASE WHEN count(*) FILTER (WHERE l.snapshot_date <= v.activity_date) > 0
              THEN arg_max(l.capacity_id, l.snapshot_date) FILTER (WHERE l.snapshot_date <= v.activity_date)
              ELSE arg_min(l.capacity_id, l.snapshot_date) END AS capacity_id
  FROM view_days v JOIN listed l ON l.client = v.client AND l.id = v.WorkspaceId
  GROUP BY v.client, v.WorkspaceId, v.activity_date
)
SELECT v.client, v.activity_date, r.capacity_id, count(*) AS views, count(DISTINCT v.WorkspaceId) AS workspaces,
       count(DISTINCT lower(v.UserId)) AS viewers
FROM views v LEFT JOIN resolved r
  ON r.client = v.client AND r.WorkspaceId = v.WorkspaceId AND r.activity_date = v.activity_date
GROUP BY v.client, v.activity_date, r.capacity_id
"""
