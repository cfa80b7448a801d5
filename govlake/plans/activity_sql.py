"""Reference SQL (DuckDB dialect) for the activity jobs, over the landed tables by name.

Each statement computes the same result as the job of the same name from the
flat landed tables, written independently of the Spark code; tests run both
and compare.
"""

# Report views: latest landing of each file, ViewReport, creation time inside the file's UTC day.
_VIEWS = """
latest AS (SELECT client, file_name, max(landed_at) AS landed_at FROM activity_events GROUP BY client, file_name),
views AS (
  SELECT e.*, try_cast(e.CreationTime AS TIMESTAMP) AS creation_ts
  FROM activity_events e JOIN latest l
    ON e.client = l.client AND e.file_name = l.file_name AND e.landed_at = l.landed_at
  WHERE e.Activity = 'ViewReport'
    AND try_cast(e.CreationTime AS TIMESTAMP) IS NOT NULL
    AND CAST(try_cast(e.CreationTime AS TIMESTAMP) AS DATE) = e.activity_date
)"""

# One row per (client, Id) from its earliest landing, with a readable creation time.
_EVENTS = """
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY client, Id
           ORDER BY landed_at, activity_date NULLS FIRST, CreationTime NULLS FIRST, Activity NULLS FIRST,
                    UserId NULLS FIRST, ReportId NULLS FIRST, WorkspaceId NULLS FIRST, IsSuccess NULLS FIRST) AS rn
  FROM activity_events WHERE Id IS NOT NULL
),
events AS (
  SELECT *, try_cast(CreationTime AS TIMESTAMP) AS creation_ts, lower(UserId) AS usr,
         CAST(try_cast(CreationTime AS TIMESTAMP) AS DATE) AS day
  FROM ranked WHERE rn = 1
),
timed AS (SELECT * FROM events WHERE creation_ts IS NOT NULL)"""

REPORT_VIEWS_DAILY = f"""
WITH {_VIEWS}
SELECT client, activity_date, ReportId, count(*) AS views, count(DISTINCT lower(UserId)) AS viewers
FROM views GROUP BY client, activity_date, ReportId
"""

ACTIVITY_DAY_EXTRACT = f"""
WITH {_VIEWS}
SELECT client, activity_date, Id, creation_ts, CreationTime, Activity, Operation, UserId, UserKey,
       ReportId, ReportName, WorkspaceId, DatasetId, ConsumptionMethod, IsSuccess
FROM views
"""

TOP_REPORTS_PER_TENANT = f"""
WITH {_VIEWS},
per_report AS (
  SELECT client, ReportId, count(*) AS views, count(DISTINCT lower(UserId)) AS viewers,
         min(ReportName) AS report_name
  FROM views WHERE ReportId IS NOT NULL GROUP BY client, ReportId
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY client ORDER BY views DESC, ReportId ASC) AS INTEGER) AS rank
  FROM per_report
)
SELECT client, rank, ReportId, views, viewers, report_name FROM ranked WHERE rank <= 10
"""

CONSUMPTION_METHOD_SHARE = f"""
WITH {_VIEWS},
counts AS (
  SELECT client, CAST(date_trunc('month', activity_date) AS DATE) AS month, ConsumptionMethod, count(*) AS views
  FROM views GROUP BY ALL
)
SELECT client, month, ConsumptionMethod, views,
       views / sum(views) OVER (PARTITION BY client, month) AS share
FROM counts
"""

DAILY_ACTIVE_USERS = f"""
WITH {_EVENTS}
SELECT client, day, count(DISTINCT usr) AS active_users, count(*) AS events
FROM timed GROUP BY client, day
"""

ROLLING_28D_ACTIVE_USERS = f"""
WITH {_EVENTS},
span AS (SELECT client, min(day) AS first_day, max(day) AS last_day FROM timed GROUP BY client),
calendar AS (
  SELECT client, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM span
),
user_days AS (SELECT DISTINCT client, usr, day FROM timed WHERE usr IS NOT NULL)
SELECT c.client, c.day, count(DISTINCT u.usr) AS active_28d
FROM calendar c LEFT JOIN user_days u
  ON u.client = c.client AND u.day BETWEEN c.day - 27 AND c.day
GROUP BY c.client, c.day
"""

USER_LAST_ACTIVITY = f"""
WITH {_EVENTS}
SELECT client, usr AS "user", min(creation_ts) AS first_ts, max(creation_ts) AS last_ts, count(*) AS events,
       count(*) FILTER (WHERE Activity = 'ViewReport') AS views, count(DISTINCT day) AS active_days
FROM timed WHERE usr IS NOT NULL GROUP BY client, usr
"""

VIEWING_SESSIONS = f"""
WITH {_EVENTS},
ordered AS (
  SELECT *, lag(creation_ts) OVER (PARTITION BY client, usr ORDER BY creation_ts) AS prev_ts
  FROM timed WHERE usr IS NOT NULL
),
flagged AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR creation_ts - prev_ts > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY client, usr ORDER BY creation_ts ROWS UNBOUNDED PRECEDING) AS session_no
  FROM ordered
)
SELECT client, usr AS "user", min(creation_ts) AS session_start, max(creation_ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events, count(DISTINCT ReportId) AS reports
FROM flagged GROUP BY client, usr, session_no
"""

EXPORT_ACTIVITY_BY_USER = f"""
WITH {_EVENTS}
SELECT client, usr AS "user", day,
       count(*) FILTER (WHERE Activity = 'ExportReport') AS exports,
       count(*) FILTER (WHERE Activity = 'ShareReport') AS shares,
       count(DISTINCT ReportId) AS reports,
       count(*) FILTER (WHERE NOT IsSuccess) AS failed
FROM timed WHERE Activity IN ('ExportReport', 'ShareReport')
GROUP BY client, usr, day
"""

LATE_ACTIVITY_FILES = """
WITH landings AS (
  SELECT client, file_name, activity_date, landed_at, count(*) AS events
  FROM activity_events GROUP BY ALL
),
numbered AS (
  SELECT *, CAST(CAST(landed_at AS DATE) - activity_date AS INTEGER) AS lag_days,
         CAST(row_number() OVER (PARTITION BY client, file_name ORDER BY landed_at) AS INTEGER) AS landing_no,
         count(*) OVER (PARTITION BY client, file_name) AS file_landings
  FROM landings
)
SELECT client, file_name, activity_date, landed_at, lag_days, events, landing_no
FROM numbered WHERE lag_days > 1 OR file_landings > 1
"""

DUPLICATE_EVENT_AUDIT = """
SELECT client, Id, count(*) AS occurrences, count(DISTINCT landed_at) AS landings,
       count(DISTINCT file_name) AS files,
       count(DISTINCT (activity_date, file_name, Id, RecordType, CreationTime, Operation, OrganizationId,
                       UserType, UserKey, Workload, UserId, ClientIP, UserAgent, Activity, ItemName,
                       WorkspaceId, WorkSpaceName, ReportId, ReportName, ReportType, DatasetId, DatasetName,
                       DashboardId, DashboardName, ConsumptionMethod, DistributionMethod, IsSuccess,
                       ActivityId)) = 1 AS identical
FROM activity_events WHERE Id IS NOT NULL
GROUP BY client, Id HAVING count(*) > 1
"""

MISSING_ACTIVITY_DAYS = """
WITH bi AS (SELECT DISTINCT client FROM tenants WHERE service = 'bi' AND enabled),
days AS (
  SELECT client, CAST(unnest(generate_series(DATE '2024-01-30' - 28, DATE '2024-01-30', INTERVAL 1 DAY)) AS DATE) AS missing_date
  FROM bi
),
present AS (SELECT DISTINCT client, activity_date FROM activity_events)
SELECT d.client, d.missing_date, CAST(DATE '2024-01-30' - d.missing_date AS INTEGER) AS days_back
FROM days d LEFT JOIN present p ON p.client = d.client AND p.activity_date = d.missing_date
WHERE p.client IS NULL
"""

LANDED_FILE_INVENTORY = r"""
WITH files AS (
  SELECT file_name, 'activity' AS source, landed_at FROM activity_events
  UNION ALL SELECT file_name, 'cost' AS source, landed_at FROM cost_responses
),
per_file AS (
  SELECT file_name, source, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
         count(DISTINCT landed_at) AS landings
  FROM files GROUP BY file_name, source
)
SELECT file_name, source,
  CASE WHEN regexp_matches(file_name, '^(.+)_activities_(\d{8})$')
       THEN regexp_extract(file_name, '^(.+)_activities_(\d{8})$', 1) END AS client,
  CASE WHEN regexp_matches(file_name, '^(.+)_activities_(\d{8})$') THEN 'activities'
       WHEN regexp_matches(file_name, '^(.+)_historical_costs$') THEN 'historical_costs'
       WHEN regexp_matches(file_name, '^(.+)_costs_(\d{8})$') THEN 'costs' END AS entity,
  CASE WHEN regexp_matches(file_name, '^(.+)_historical_costs$')
       THEN regexp_extract(file_name, '^(.+)_historical_costs$', 1)
       WHEN regexp_matches(file_name, '^(.+)_costs_(\d{8})$')
       THEN regexp_extract(file_name, '^(.+)_costs_(\d{8})$', 1) END AS subscription_id,
  CASE WHEN regexp_matches(file_name, '^(.+)_activities_(\d{8})$')
       THEN CAST(try_strptime(regexp_extract(file_name, '^(.+)_activities_(\d{8})$', 2), '%d%m%Y') AS DATE)
       WHEN regexp_matches(file_name, '^(.+)_costs_(\d{8})$') AND NOT regexp_matches(file_name, '^(.+)_historical_costs$')
       THEN CAST(try_strptime(regexp_extract(file_name, '^(.+)_costs_(\d{8})$', 2), '%d%m%Y') AS DATE) END AS file_date,
  first_landed_at, last_landed_at, landings
FROM per_file
"""

INCREMENTAL_ACTIVITIES = """
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY client, Id
           ORDER BY landed_at, activity_date NULLS FIRST, CreationTime NULLS FIRST, Activity NULLS FIRST,
                    UserId NULLS FIRST, ReportId NULLS FIRST, WorkspaceId NULLS FIRST, IsSuccess NULLS FIRST) AS rn
  FROM activity_events WHERE Id IS NOT NULL
)
SELECT client, Id, activity_date, CreationTime, Activity, UserId, ReportId, WorkspaceId, IsSuccess,
       landed_at AS first_landed_at
FROM ranked WHERE rn = 1
"""

REPORT_VIEWS_HOURLY_STREAM = f"""
WITH {_EVENTS}
SELECT client, ReportId, date_trunc('hour', creation_ts) AS window_start,
       date_trunc('hour', creation_ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS views, count(DISTINCT usr) AS viewers
FROM timed WHERE Activity = 'ViewReport'
GROUP BY client, ReportId, date_trunc('hour', creation_ts)
"""
