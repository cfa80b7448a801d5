"""Reference SQL (DuckDB dialect) for the scan jobs, over the landed tables by name.

Written independently of the Spark code with DuckDB's JSON functions; tests
run both and compare.
"""

# Workspaces, principals and collection elements of every distinct, parseable scan.
_SCAN = """
scans AS (SELECT DISTINCT ON (scan_id) * FROM scan_results),
docs AS (
  SELECT client, snapshot_date, batch_no, scan_id, try_cast(body AS JSON) AS doc FROM scans
  WHERE try_cast(body AS JSON) IS NOT NULL
),
ws AS (
  SELECT client, snapshot_date, batch_no, scan_id, w, w ->> 'id' AS workspace_id
  FROM (SELECT *, unnest(json_extract(doc, '$.workspaces[*]')) AS w FROM docs
        WHERE json_type(doc, '$.workspaces') = 'ARRAY')
),
ws_principals AS (
  SELECT client, snapshot_date, workspace_id, p
  FROM (SELECT *, unnest(json_extract(w, '$.users[*]')) AS p FROM ws WHERE json_type(w, '$.users') = 'ARRAY')
),
members AS (SELECT client, snapshot_date, workspace_id, w, unnest(json_keys(w)) AS k FROM ws
            WHERE json_type(w) = 'OBJECT'),
elements AS (
  SELECT client, snapshot_date, workspace_id, k AS collection, regexp_replace(k, 's+$', '') AS object_type, o,
         CASE WHEN json_type(o) = 'OBJECT' AND json_type(o -> 'id') = 'VARCHAR' AND (o ->> 'id') <> ''
              THEN o ->> 'id'
              WHEN json_type(o) = 'OBJECT' THEN o ->> 'objectId' END AS object_id
  FROM (SELECT *, unnest(json_extract(w -> k, '$[*]')) AS o FROM members
        WHERE k <> 'users' AND json_type(w -> k) = 'ARRAY')
),
obj_principals AS (
  SELECT client, snapshot_date, workspace_id, object_type, object_id, p
  FROM (SELECT *, unnest(json_extract(o, '$.users[*]')) AS p FROM elements
        WHERE json_type(o) = 'OBJECT' AND json_type(o, '$.users') = 'ARRAY')
),
rights AS (
  SELECT 'workspace' AS kind, client, snapshot_date, workspace_id, workspace_id AS target, 'workspace' AS target_type, p
  FROM ws_principals
  UNION ALL
  SELECT 'object', client, snapshot_date, workspace_id, object_id, object_type, p FROM obj_principals
),
graded AS (
  SELECT *, p ->> 'graphId' AS graph_id,
         CASE WHEN json_type(p) = 'OBJECT'
              THEN p ->> list_min(list_filter(json_keys(p), lambda k: contains(k, 'UserAccessRight'))) END AS access_right
  FROM rights
),
grants AS (
  SELECT kind, client, snapshot_date, graph_id AS userID, target AS objectID, access_right AS accessType,
         target_type AS objectType
  FROM graded WHERE graph_id IS NOT NULL AND access_right IS NOT NULL
),
user_access AS (
  SELECT DISTINCT client, snapshot_date, userID, objectID, accessType, objectType FROM grants
),
content AS (
  SELECT client, snapshot_date, workspace_id AS workspaceID, object_id AS objectID, object_type AS objectType
  FROM elements WHERE json_type(o) = 'OBJECT' AND object_id IS NOT NULL
),
silver_users AS (
  SELECT DISTINCT client, snapshot_date, p ->> 'graphId' AS graphId,
         CASE WHEN json_exists(p, '$.emailAddress') THEN p ->> 'emailAddress' ELSE '' END AS emailAddress,
         CASE WHEN json_exists(p, '$.displayName') THEN p ->> 'displayName' ELSE '' END AS displayName
  FROM ws_principals WHERE p ->> 'graphId' IS NOT NULL
),
latest AS (SELECT client, max(snapshot_date) AS latest_day FROM scan_results GROUP BY client)"""

SCAN_WORKSPACES = f"""
WITH {_SCAN}
SELECT client, snapshot_date, batch_no, scan_id, workspace_id, CAST(w AS VARCHAR) AS workspace_json FROM ws
"""

WORKSPACE_CONTENT = f"WITH {_SCAN} SELECT * FROM content"

WORKSPACE_GRANTS = f"""
WITH {_SCAN}
SELECT client, snapshot_date, userID, objectID, accessType, objectType FROM grants WHERE kind = 'workspace'
"""

OBJECT_GRANTS = f"""
WITH {_SCAN}
SELECT client, snapshot_date, userID, objectID, accessType, objectType FROM grants WHERE kind = 'object'
"""

USER_ACCESS = f"WITH {_SCAN} SELECT * FROM user_access"

SILVER_USERS = f"WITH {_SCAN} SELECT * FROM silver_users"

OBJECT_DIMENSIONS = f"""
WITH {_SCAN},
attrs AS (
  SELECT DISTINCT client, snapshot_date, collection, object_type, object_id,
         list_sort(list_transform(list_filter(json_keys(o), lambda k: json_type(o -> k) = 'VARCHAR'),
                                  lambda k: {{'key': k, 'value': o ->> k}})) AS entries
  FROM elements WHERE json_type(o) = 'OBJECT'
)
SELECT client, snapshot_date, collection, object_type, object_id, map_from_entries(entries) AS attributes FROM attrs
"""

SCAN_REJECTS = f"""
WITH {_SCAN}
SELECT client, snapshot_date, workspace_id,
       CASE WHEN kind = 'workspace' THEN 'workspace' ELSE target_type END AS object_type,
       CASE WHEN graph_id IS NULL THEN 'missing_graph_id' ELSE 'missing_access_right' END AS reason,
       CAST(p AS VARCHAR) AS record_json
FROM graded WHERE graph_id IS NULL OR access_right IS NULL
UNION ALL
SELECT client, snapshot_date, workspace_id, object_type, 'missing_object_id', CAST(o AS VARCHAR)
FROM elements WHERE object_id IS NULL
"""

EFFECTIVE_REPORT_ACCESS = f"""
WITH {_SCAN},
ua AS (SELECT u.* FROM user_access u JOIN latest l ON l.client = u.client AND l.latest_day = u.snapshot_date),
reports AS (
  SELECT DISTINCT c.client, c.workspaceID, c.objectID FROM content c
  JOIN latest l ON l.client = c.client AND l.latest_day = c.snapshot_date
  WHERE c.objectType = 'report'
)
SELECT DISTINCT r.client, r.objectID AS report_id, ua.userID AS user_id, 'report:' || ua.accessType AS via
FROM reports r JOIN ua ON ua.client = r.client AND ua.objectID = r.objectID AND ua.objectType = 'report'
UNION
SELECT DISTINCT r.client, r.objectID, ua.userID, 'workspace:' || ua.accessType
FROM reports r JOIN ua ON ua.client = r.client AND ua.objectID = r.workspaceID AND ua.objectType = 'workspace'
"""

ACCESS_CHANGES = f"""
WITH {_SCAN},
days AS (SELECT DISTINCT client, snapshot_date FROM scan_results),
pairs AS (
  SELECT * FROM (SELECT client, snapshot_date AS day,
                        lag(snapshot_date) OVER (PARTITION BY client ORDER BY snapshot_date) AS prev_day FROM days)
  WHERE prev_day IS NOT NULL
),
on_day AS (SELECT p.client, p.day, p.prev_day, u.userID, u.objectID, u.accessType, u.objectType
           FROM pairs p JOIN user_access u ON u.client = p.client AND u.snapshot_date = p.day),
on_prev AS (SELECT p.client, p.day, p.prev_day, u.userID, u.objectID, u.accessType, u.objectType
            FROM pairs p JOIN user_access u ON u.client = p.client AND u.snapshot_date = p.prev_day)
SELECT client, day AS snapshot_date, 'added' AS change, userID, objectID, accessType, objectType
FROM (SELECT * FROM on_day EXCEPT SELECT * FROM on_prev)
UNION ALL
SELECT client, day, 'removed', userID, objectID, accessType, objectType
FROM (SELECT * FROM on_prev EXCEPT SELECT * FROM on_day)
"""

WORKSPACE_ADMIN_COVERAGE = f"""
WITH {_SCAN},
lw AS (
  SELECT ws.client, ws.workspace_id, min(ws.w ->> 'name') AS name FROM ws
  JOIN latest l ON l.client = ws.client AND l.latest_day = ws.snapshot_date
  WHERE ws.workspace_id IS NOT NULL GROUP BY ws.client, ws.workspace_id
),
g AS (
  SELECT g.client, g.objectID AS workspace_id,
         count(DISTINCT g.userID) FILTER (WHERE g.accessType = 'Admin') AS admins,
         count(DISTINCT g.userID) AS members
  FROM grants g JOIN latest l ON l.client = g.client AND l.latest_day = g.snapshot_date
  WHERE g.kind = 'workspace' GROUP BY g.client, g.objectID
)
SELECT lw.client, lw.workspace_id, lw.name, coalesce(g.admins, 0) AS admins, coalesce(g.members, 0) AS members,
       coalesce(g.admins, 0) = 0 AS no_admin
FROM lw LEFT JOIN g ON g.client = lw.client AND g.workspace_id = lw.workspace_id
"""

EXTERNAL_PRINCIPAL_GRANTS = f"""
WITH {_SCAN},
emails AS (
  SELECT DISTINCT s.client, s.graphId, lower(trim(string_split(s.emailAddress, '@')[-1])) AS email_domain
  FROM silver_users s JOIN latest l ON l.client = s.client AND l.latest_day = s.snapshot_date
  WHERE s.emailAddress IS NOT NULL AND s.emailAddress <> ''
)
SELECT DISTINCT u.client, u.userID, u.objectID, u.objectType, u.accessType, e.email_domain
FROM user_access u JOIN latest l ON l.client = u.client AND l.latest_day = u.snapshot_date
JOIN emails e ON e.client = u.client AND e.graphId = u.userID
WHERE e.email_domain <> u.client || '.example'
"""

_DIMENSIONS = """
dims AS (
  SELECT DISTINCT client, snapshot_date, collection, object_type, object_id,
         list_sort(list_transform(list_filter(json_keys(o), lambda k: json_type(o -> k) = 'VARCHAR'),
                                  lambda k: {'key': k, 'value': o ->> k})) AS entries
  FROM elements WHERE json_type(o) = 'OBJECT'
),
dim_attrs AS (
  SELECT *, list_filter(entries, lambda e: e.key = 'name')[1].value AS name_attr,
         list_filter(entries, lambda e: e.key = 'displayName')[1].value AS display_attr,
         list_filter(entries, lambda e: e.key = 'datasetId')[1].value AS dataset_attr
  FROM dims
)"""

CONTENT_CHANGES = f"""
WITH {_SCAN}, {_DIMENSIONS},
days AS (SELECT DISTINCT client, snapshot_date FROM scan_results),
pairs AS (
  SELECT * FROM (SELECT client, snapshot_date AS day,
                        lag(snapshot_date) OVER (PARTITION BY client ORDER BY snapshot_date) AS prev_day FROM days)
  WHERE prev_day IS NOT NULL
),
names AS (
  SELECT client, snapshot_date, object_type, object_id, min(nm) AS name
  FROM (SELECT *, unnest([name_attr, display_attr]) AS nm FROM dim_attrs)
  GROUP BY ALL
),
objects AS (
  SELECT o.*, n.name FROM (SELECT DISTINCT client, snapshot_date, objectType AS object_type, objectID AS object_id
                           FROM content) o
  LEFT JOIN names n ON n.client = o.client AND n.snapshot_date = o.snapshot_date
   AND n.object_type = o.object_type AND n.object_id = o.object_id
),
cur AS (SELECT p.client, p.day, o.object_type, o.object_id, o.name FROM pairs p
        JOIN objects o ON o.client = p.client AND o.snapshot_date = p.day),
prev AS (SELECT p.client, p.day, o.object_type, o.object_id, o.name FROM pairs p
         JOIN objects o ON o.client = p.client AND o.snapshot_date = p.prev_day)
SELECT coalesce(c.client, p.client) AS client, coalesce(c.day, p.day) AS snapshot_date,
       CASE WHEN p.object_id IS NULL THEN 'added' WHEN c.object_id IS NULL THEN 'removed' ELSE 'renamed' END AS change,
       coalesce(c.object_type, p.object_type) AS object_type, coalesce(c.object_id, p.object_id) AS object_id,
       p.name AS old_name, c.name AS new_name
FROM cur c FULL OUTER JOIN prev p
  ON c.client = p.client AND c.day = p.day AND c.object_type = p.object_type AND c.object_id = p.object_id
WHERE p.object_id IS NULL OR c.object_id IS NULL OR c.name IS DISTINCT FROM p.name
"""

REPORT_CATALOG = f"""
WITH {_SCAN}, {_DIMENSIONS},
latest_dims AS (SELECT d.* FROM dim_attrs d JOIN latest l ON l.client = d.client AND l.latest_day = d.snapshot_date),
reports AS (
  SELECT client, snapshot_date, object_id AS report_id, name_attr AS report_name, dataset_attr AS dataset_id,
         row_number() OVER (PARTITION BY client, object_id
                            ORDER BY name_attr IS NULL, name_attr, dataset_attr NULLS FIRST) AS rn
  FROM latest_dims WHERE collection = 'reports'
),
homes AS (SELECT client, snapshot_date, objectID AS report_id, min(workspaceID) AS workspace_id
          FROM content WHERE objectType = 'report' GROUP BY ALL),
ws_names AS (SELECT client, snapshot_date, workspace_id, min(w ->> 'name') AS workspace_name
             FROM ws WHERE workspace_id IS NOT NULL GROUP BY ALL),
ds_names AS (SELECT client, snapshot_date, object_id AS dataset_id, min(name_attr) AS dataset_name
             FROM latest_dims WHERE collection = 'datasets' GROUP BY ALL)
SELECT r.client, r.report_id, r.report_name, h.workspace_id, w.workspace_name, r.dataset_id, d.dataset_name
FROM reports r
LEFT JOIN homes h ON h.client = r.client AND h.snapshot_date = r.snapshot_date AND h.report_id = r.report_id
LEFT JOIN ws_names w ON w.client = r.client AND w.snapshot_date = r.snapshot_date AND w.workspace_id = h.workspace_id
LEFT JOIN ds_names d ON d.client = r.client AND d.snapshot_date = r.snapshot_date AND d.dataset_id = r.dataset_id
WHERE r.rn = 1
"""

GOLD_DIM_USERS = f"""
WITH {_SCAN},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY client, graphId
                               ORDER BY snapshot_date, emailAddress NULLS FIRST, displayName NULLS FIRST) AS rn
  FROM silver_users
)
SELECT client, graphId, emailAddress, displayName, snapshot_date AS first_loaded FROM ranked WHERE rn = 1
"""

GOLD_FACT_USER_ACCESS = f"""
WITH {_SCAN}
SELECT client, userID, objectID, accessType, objectType, min(snapshot_date) AS first_loaded
FROM user_access GROUP BY client, userID, objectID, accessType, objectType
"""

MERGE_NEW_ROWS = f"""
WITH {_SCAN},
target AS (
  SELECT client, userID, objectID, accessType, objectType, min(snapshot_date) AS first_seen
  FROM user_access WHERE snapshot_date BETWEEN DATE '2024-01-27' AND DATE '2024-01-29'
  GROUP BY ALL
),
batch AS (SELECT client, userID, objectID, accessType, objectType FROM user_access
          WHERE snapshot_date = DATE '2024-01-30')
SELECT * FROM target
UNION ALL
SELECT b.*, CAST(NULL AS DATE) AS first_seen FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM target t WHERE t.client IS NOT DISTINCT FROM b.client
                  AND t.userID IS NOT DISTINCT FROM b.userID AND t.objectID IS NOT DISTINCT FROM b.objectID
                  AND t.accessType IS NOT DISTINCT FROM b.accessType AND t.objectType IS NOT DISTINCT FROM b.objectType)
"""

UNUSED_REPORTS = f"""
WITH {_SCAN},
reports AS (
  SELECT c.client, c.objectID AS report_id, min(c.workspaceID) AS workspace_id, l.latest_day
  FROM content c JOIN latest l ON l.client = c.client AND l.latest_day = c.snapshot_date
  WHERE c.objectType = 'report' GROUP BY c.client, c.objectID, l.latest_day
),
vlatest AS (SELECT client, file_name, max(landed_at) AS landed_at FROM activity_events GROUP BY client, file_name),
views AS (
  SELECT e.* FROM activity_events e JOIN vlatest v
    ON e.client = v.client AND e.file_name = v.file_name AND e.landed_at = v.landed_at
  WHERE e.Activity = 'ViewReport' AND try_cast(e.CreationTime AS TIMESTAMP) IS NOT NULL
    AND CAST(try_cast(e.CreationTime AS TIMESTAMP) AS DATE) = e.activity_date
)
SELECT r.client, r.report_id, r.workspace_id, max(v.activity_date) AS last_view_date
FROM reports r LEFT JOIN views v ON v.client = r.client AND v.ReportId = r.report_id
GROUP BY r.client, r.report_id, r.workspace_id, r.latest_day
HAVING count(*) FILTER (WHERE v.activity_date BETWEEN r.latest_day - 28 AND r.latest_day) = 0
"""

TENANT_DAILY_SUMMARY = f"""
WITH {_SCAN},
vlatest AS (SELECT client, file_name, max(landed_at) AS landed_at FROM activity_events GROUP BY client, file_name),
views AS (
  SELECT e.* FROM activity_events e JOIN vlatest v
    ON e.client = v.client AND e.file_name = v.file_name AND e.landed_at = v.landed_at
  WHERE e.Activity = 'ViewReport' AND try_cast(e.CreationTime AS TIMESTAMP) IS NOT NULL
    AND CAST(try_cast(e.CreationTime AS TIMESTAMP) AS DATE) = e.activity_date
),
days AS (SELECT DISTINCT client, snapshot_date AS day FROM scan_results
         UNION SELECT DISTINCT client, activity_date FROM activity_events),
w AS (SELECT client, snapshot_date AS day, count(DISTINCT workspace_id) AS n FROM ws GROUP BY ALL),
o AS (SELECT client, snapshot_date AS day, count(DISTINCT (objectType, objectID)) AS n FROM content GROUP BY ALL),
g AS (SELECT client, snapshot_date AS day, count(*) AS n FROM user_access GROUP BY ALL),
u AS (SELECT client, snapshot_date AS day, count(DISTINCT graphId) AS n FROM silver_users GROUP BY ALL),
v AS (SELECT client, activity_date AS day, count(*) AS n, count(DISTINCT lower(UserId)) AS viewers
      FROM views GROUP BY ALL)
SELECT d.client, d.day, coalesce(w.n, 0) AS workspaces, coalesce(o.n, 0) AS objects, coalesce(g.n, 0) AS grants,
       coalesce(u.n, 0) AS users, coalesce(v.n, 0) AS views, coalesce(v.viewers, 0) AS viewers
FROM days d
LEFT JOIN w ON w.client = d.client AND w.day = d.day
LEFT JOIN o ON o.client = d.client AND o.day = d.day
LEFT JOIN g ON g.client = d.client AND g.day = d.day
LEFT JOIN u ON u.client = d.client AND u.day = d.day
LEFT JOIN v ON v.client = d.client AND v.day = d.day
"""

_LINEAGE = """
latest_elements AS (
  SELECT e.* FROM elements e JOIN latest l ON l.client = e.client AND l.latest_day = e.snapshot_date
  WHERE json_type(e.o) = 'OBJECT'
),
lineage_reports AS (
  SELECT client, snapshot_date, object_id AS report_id, o ->> 'datasetId' AS dataset_ref
  FROM latest_elements WHERE collection = 'reports'
),
dataset_sources AS (
  SELECT DISTINCT client, snapshot_date, object_id AS dataset_id, u ->> 'datasourceInstanceId' AS datasource_id
  FROM (SELECT *, unnest(CASE WHEN json_type(o, '$.datasourceUsages') = 'ARRAY'
                                   AND json_array_length(o, '$.datasourceUsages') > 0
                              THEN json_extract(o, '$.datasourceUsages[*]') ELSE [NULL::JSON] END) AS u
        FROM latest_elements WHERE collection = 'datasets')
),
source_types AS (
  SELECT client, snapshot_date, x ->> 'datasourceId' AS datasource_id, min(x ->> 'datasourceType') AS datasource_type
  FROM (SELECT client, snapshot_date, unnest(json_extract(doc, '$.datasourceInstances[*]')) AS x FROM docs
        WHERE json_type(doc, '$.datasourceInstances') = 'ARRAY')
  GROUP BY ALL
)"""

SCANNED_DATASETS = f"{_SCAN}, {_LINEAGE}"

DATASET_LINEAGE = f"""
WITH {_SCAN}, {_LINEAGE},
dataset_ids AS (SELECT DISTINCT client, snapshot_date, dataset_id FROM dataset_sources)
SELECT DISTINCT r.client, r.report_id, d.dataset_id, s.datasource_id, t.datasource_type
FROM lineage_reports r
LEFT JOIN dataset_ids d ON d.client = r.client AND d.snapshot_date = r.snapshot_date AND d.dataset_id = r.dataset_ref
LEFT JOIN dataset_sources s ON s.client = d.client AND s.snapshot_date = d.snapshot_date AND s.dataset_id = d.dataset_id
LEFT JOIN source_types t ON t.client = s.client AND t.snapshot_date = s.snapshot_date
  AND t.datasource_id = s.datasource_id
"""

DATASOURCE_USAGE = f"""
WITH {_SCAN}, {_LINEAGE},
uses AS (SELECT * FROM dataset_sources WHERE datasource_id IS NOT NULL),
links AS (SELECT DISTINCT client, snapshot_date, dataset_ref AS dataset_id, report_id FROM lineage_reports
          WHERE dataset_ref IS NOT NULL)
SELECT u.client, u.datasource_id, t.datasource_type, count(DISTINCT u.dataset_id) AS datasets,
       count(DISTINCT l.report_id) AS reports
FROM uses u
LEFT JOIN links l ON l.client = u.client AND l.snapshot_date = u.snapshot_date AND l.dataset_id = u.dataset_id
LEFT JOIN source_types t ON t.client = u.client AND t.snapshot_date = u.snapshot_date
  AND t.datasource_id = u.datasource_id
GROUP BY u.client, u.snapshot_date, u.datasource_id, t.datasource_type
"""
