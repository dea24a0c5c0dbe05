"""DuckDB SQL that states what the jobs return, for cross-checking.

Each constant is a complete query over views named after the input tables.
Period bounds are placeholders filled by :func:`render` from a
:class:`~loadclock.settings.Settings`.  The SQL uses other methods than the
Spark jobs (a recursive CTE for lineage, row numbers for medians, GLOB for
patterns), so agreement between the two means something.
"""

from __future__ import annotations

import datetime as dt

from loadclock.settings import Settings


def render(sql: str, settings: Settings) -> str:
    """Fill the period placeholders of ``sql``."""

    def ts(value: dt.datetime) -> str:
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")

    old, new = settings.path_prefixes[0]
    return (
        sql.replace("{start}", ts(settings.start_ts()))
        .replace("{end}", ts(settings.end_ts()))
        .replace("{inv_lo}", ts(settings.lookback_ts(settings.inventory_lookback_days)))
        .replace("{step_lo}", ts(settings.lookback_ts(settings.step_lookback_days)))
        .replace("{job_lo}", ts(settings.lookback_ts(settings.job_lookback_days)))
        .replace("{as_of}", settings.as_of.isoformat())
        .replace("{from_date}", settings.period_start.isoformat())
        .replace("{to_date}", settings.period_end.isoformat())
        .replace("{alias}", old.replace("'", "''"))
        .replace("{share}", new.replace("'", "''"))
    )


ACTIVE_TENANTS_SQL = """
SELECT tenant, server_name, database_name FROM tenants WHERE active
"""

BUILD_CATALOG_SQL = """
SELECT d.tenant, d.dataset_id, d.schedule, d.dataset_name, dd.detail_id, dd.detail_name,
       dd.file_pattern, dd.file_ext, m.map_id, m.map_name, m.map_folder, m.server_name,
       m.database_name, m.table_name, m.adv_tracking
FROM datasets d
JOIN dataset_details dd ON dd.tenant = d.tenant AND dd.dataset_id = d.dataset_id
JOIN maps m ON m.tenant = dd.tenant AND m.detail_id = dd.detail_id
WHERE m.active
"""

DATASET_SCHEDULES_SQL = f"SELECT DISTINCT tenant, dataset_id, schedule FROM ({BUILD_CATALOG_SQL})"

# Shared building blocks: staged inputs of one month.  ``{scope}`` limits
# the logs to active tenants (the fact) or keeps every tenant.
_STAGING = """
act AS (SELECT tenant FROM tenants WHERE active),
cat AS ({catalog}),
sched AS (SELECT DISTINCT tenant, dataset_id, schedule FROM cat),
inv AS (
  SELECT tenant, auto_id, stage,
         replace(path, '{alias}', '{share}') AS path,
         replace(folder, '{alias}', '{share}') AS folder,
         file_name, file_size, created_at, modified_at,
         CASE WHEN created_at > modified_at AND date_diff('day', modified_at, created_at) < 5
              THEN modified_at ELSE created_at END AS landed_at
  FROM inventory
  WHERE created_at BETWEEN TIMESTAMP '{inv_lo}' AND TIMESTAMP '{end}' {scope}
),
ld AS (
  SELECT *, CASE WHEN length(rtrim(source_name)) > length(rtrim(file_name))
                 THEN source_name ELSE file_name END AS p
  FROM load_log
  WHERE load_start BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}' {scope}
),
L AS (
  SELECT tenant, min(replace(p, '{alias}', '{share}')) AS file_path, file_size,
         min(source_name) AS source_name, min(map_name) AS map_name,
         max(records_written) AS records_written, min(load_start) AS load_start,
         min(load_end) AS load_end
  FROM ld
  WHERE p IS NOT NULL AND lower(p) NOT LIKE '%sunset%'
  GROUP BY tenant, lower(rtrim(replace(p, '{alias}', '{share}'))), file_size, lower(rtrim(source_name))
),
st AS (
  SELECT tenant, dataset_id, function_name, in_file_name,
         replace(in_folder, '{alias}', '{share}') || '\\' || in_file_name AS in_path,
         replace(out_folder, '{alias}', '{share}') || '\\' || out_file_name AS out_path,
         in_created_at, in_file_size
  FROM step_log
  WHERE started_at > TIMESTAMP '{step_lo}' AND function_name IS NOT NULL
    AND function_name <> 'Inventory-FTP' {scope}
),
jb AS (
  SELECT tenant, dataset_id, replace(folder, '{alias}', '{share}') || '\\' || file_name AS path
  FROM job_log
  WHERE started_at > TIMESTAMP '{job_lo}' AND function_name IS NOT NULL
    AND function_name <> 'SSIS Package' {scope}
),
pairs AS (
  SELECT tenant, min(file_name) AS file_name, file_size,
         min(CASE WHEN upper(stage) = 'RAW' THEN landed_at END) AS raw_landed_at,
         min(CASE WHEN upper(stage) = 'SPLIT' THEN landed_at END) AS split_landed_at,
         min(CASE WHEN upper(stage) = 'FTP' THEN landed_at END) AS ftp_landed_at,
         count(*) AS row_count
  FROM inv
  GROUP BY tenant, lower(rtrim(file_name)), file_size
  HAVING count(CASE WHEN upper(stage) = 'RAW' THEN 1 END) > 0
     AND count(CASE WHEN upper(stage) = 'SPLIT' THEN 1 END) > 0
),
edges AS (SELECT DISTINCT * FROM st),
tr(tenant, dataset_id, function_name, in_file_name, in_path, out_path, in_created_at,
   in_file_size, level, root_name, root_path) AS (
  SELECT tenant, dataset_id, function_name, in_file_name, in_path, out_path, in_created_at,
         in_file_size, 1, in_file_name, in_path
  FROM edges
  UNION
  SELECT b.tenant, b.dataset_id, b.function_name, b.in_file_name, b.in_path, b.out_path,
         b.in_created_at, b.in_file_size, a.level + 1, a.root_name, a.root_path
  FROM tr a JOIN edges b
    ON a.tenant = b.tenant AND lower(rtrim(a.out_path)) = lower(rtrim(b.in_path))
  WHERE a.level < 100
    AND NOT (lower(rtrim(a.in_path)) = lower(rtrim(a.out_path))
             AND a.dataset_id IS NOT DISTINCT FROM b.dataset_id
             AND a.function_name IS NOT DISTINCT FROM b.function_name
             AND a.in_file_name IS NOT DISTINCT FROM b.in_file_name
             AND a.in_path IS NOT DISTINCT FROM b.in_path
             AND a.out_path IS NOT DISTINCT FROM b.out_path
             AND a.in_created_at IS NOT DISTINCT FROM b.in_created_at
             AND a.in_file_size IS NOT DISTINCT FROM b.in_file_size)
),
deep AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY tenant, lower(rtrim(out_path)), dataset_id, lower(rtrim(in_path))
      ORDER BY level DESC, root_name NULLS FIRST, root_path NULLS FIRST,
               function_name NULLS FIRST, in_created_at NULLS FIRST, in_file_size NULLS FIRST,
               in_file_name NULLS FIRST, in_path NULLS FIRST, out_path NULLS FIRST) AS rn
    FROM tr) WHERE rn = 1
),
rep AS (
  SELECT d.tenant, d.dataset_id, d.function_name, d.in_file_name, d.in_path,
         CASE WHEN d.out_path IS NULL AND d.function_name IN ('Decompress-File', 'Copy-File')
              THEN (SELECT min(l.file_path) FROM L l
                    WHERE l.tenant = d.tenant
                      AND lower(l.file_path) GLOB '*' || replace(replace(replace(
                          lower(d.root_name), '\\', '\\\\'), '%', '*'), '_', '?') || '*')
              ELSE d.out_path END AS out_path,
         d.in_created_at, d.in_file_size, d.level, d.root_name, d.root_path
  FROM deep d
)
"""

_ACTIVE_SCOPE = "AND tenant IN (SELECT tenant FROM act)"


def _staging(active_only: bool) -> str:
    return _STAGING.replace("{catalog}", BUILD_CATALOG_SQL).replace(
        "{scope}", _ACTIVE_SCOPE if active_only else ""
    )


_FACT_BODY = """
, fact_rows AS (
  SELECT l.tenant, l.file_path, l.map_name, l.load_end,
         r.dataset_id AS r_ds, r.in_path AS r_in, r.root_path AS r_root,
         i.landed_at AS i_landed, i.created_at AS i_created,
         ir.landed_at AS ir_landed, ir.created_at AS ir_created,
         isp.landed_at AS is_landed, isp.created_at AS is_created,
         f.raw_landed_at AS f_raw, f.ftp_landed_at AS f_ftp,
         d1.schedule AS d1, d2.schedule AS d2, d3.schedule AS d3
  FROM L l
  LEFT JOIN rep r ON r.tenant = l.tenant
       AND lower(rtrim(r.out_path)) = lower(rtrim(replace(lower(l.file_path), '_fixed.txt', '')))
  LEFT JOIN inv i ON i.tenant = l.tenant AND lower(rtrim(i.path)) = lower(rtrim(r.{origin}))
  LEFT JOIN inv ir ON ir.tenant = l.tenant AND upper(ir.stage) = 'RAW'
       AND lower(rtrim(ir.path)) = lower(rtrim(l.file_path))
  LEFT JOIN inv isp ON isp.tenant = l.tenant AND upper(isp.stage) = 'SPLIT'
       AND lower(rtrim(isp.path)) = lower(rtrim(l.file_path))
  LEFT JOIN pairs f ON f.tenant = l.tenant
       AND lower(rtrim(f.file_name)) = lower(rtrim(l.source_name)) AND f.file_size = l.file_size
  LEFT JOIN sched d1 ON d1.tenant = l.tenant AND d1.dataset_id = r.dataset_id
  LEFT JOIN jb j ON j.tenant = l.tenant AND lower(rtrim(j.path)) = lower(rtrim(l.file_path))
  LEFT JOIN sched d2 ON d2.tenant = l.tenant AND d2.dataset_id = j.dataset_id
  LEFT JOIN cat d3 ON d3.tenant = l.tenant
       AND rtrim(replace(replace(replace(lower(regexp_extract(d3.map_name, '[^\\\\]*$')),
               '.dtsx', ''), '.tf.xml', ''), '.map.xml', ''))
         = rtrim(CASE WHEN position('\\' IN l.map_name) > 0
                 THEN replace(replace(lower(regexp_extract(l.map_name, '[^\\\\]*$')), '.dtsx', ''), '.tf.xml', '')
                 ELSE replace(replace(replace(lower(l.map_name), '.dtsx', ''), '.tf.xml', ''), '.map.xml', '') END)
       AND (CASE WHEN position('\\' IN l.file_path) > 0
                 THEN replace(lower(regexp_extract(l.file_path, '[^\\\\]*$')), '.' || lower(d3.file_ext), '')
                 ELSE lower(l.file_path) END)
           GLOB replace(replace(replace(lower(d3.file_pattern), '*', '%'), '%', '*'), '_', '?')
),
fact AS (
  SELECT tenant,
         date_diff('hour', {start_expr}, load_end) AS tat_hours,
         coalesce(d1, d2, d3) AS frequency,
         file_path, map_name, {origin_col} AS in_path,
         i_created AS origin_created_at, ir_created AS raw_created_at,
         is_created AS split_created_at, f_ftp AS ftp_landed_at, load_end
  FROM fact_rows
)
"""

_LANDING = "coalesce(i_landed, ir_landed, f_raw, is_landed)"
_WEEKEND_LANDING = (
    "CASE WHEN isodow(" + _LANDING + ") >= 6 THEN CAST(CAST(" + _LANDING
    + " AS DATE) AS TIMESTAMP) + to_days(CAST(8 - isodow(" + _LANDING + ") AS INTEGER)) ELSE "
    + _LANDING + " END"
)


def _fact_ctes(weekend: bool = False, origin: str = "step") -> str:
    body = _FACT_BODY.replace("{start_expr}", _WEEKEND_LANDING if weekend else _LANDING)
    body = body.replace("{origin}", "root_path" if origin == "root" else "in_path")
    body = body.replace("{origin_col}", "r_root" if origin == "root" else "r_in")
    return "WITH RECURSIVE " + _staging(True) + body


TURNAROUND_FACT_SQL = _fact_ctes() + "SELECT * FROM fact"
TURNAROUND_FACT_WEEKEND_SQL = _fact_ctes(weekend=True) + "SELECT * FROM fact"
LINEAGE_ROOT_ORIGIN_SQL = _fact_ctes(origin="root") + "SELECT * FROM fact"

_MEASURABLE = """
, m AS (
  SELECT *, coalesce(nullif(rtrim(frequency), ''), 'Adhoc') AS label
  FROM fact WHERE tat_hours IS NOT NULL AND tat_hours <> 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tenant, lower(label) ORDER BY tat_hours) AS rn,
         count(*) OVER (PARTITION BY tenant, lower(label)) AS n
  FROM m
),
stats AS (
  SELECT tenant, lower(label) AS k, min(label) AS frequency, count(*) AS n_files,
         sum(tat_hours) // count(*) AS mean_hours,
         CASE WHEN max(n) % 2 = 1 THEN max(CASE WHEN rn = (n + 1) // 2 THEN tat_hours END)
              ELSE sum(CASE WHEN rn IN (n // 2, n // 2 + 1) THEN tat_hours END) // 2 END AS median_hours
  FROM ranked GROUP BY tenant, lower(label)
)
"""

MEASURABLE_TURNAROUND_SQL = _fact_ctes() + """
SELECT tenant, tat_hours, frequency, file_path, map_name, in_path, load_end
FROM fact WHERE tat_hours IS NOT NULL AND tat_hours <> 0
"""

FREQUENCY_SUMMARY_SQL = _fact_ctes() + _MEASURABLE + """
SELECT tenant, frequency, n_files,
       CAST(mean_hours / 24.0 AS DECIMAL(18,4)) AS mean_days,
       CAST(median_hours / 24.0 AS DECIMAL(18,4)) AS median_days
FROM stats
"""

MEAN_TURNAROUND_SQL = _fact_ctes() + _MEASURABLE + """
SELECT tenant, frequency, n_files, mean_hours, CAST(mean_hours / 24.0 AS DECIMAL(18,4)) AS mean_days
FROM stats
"""

MEDIAN_TURNAROUND_SQL = _fact_ctes() + _MEASURABLE + """
SELECT tenant, frequency, median_hours, CAST(median_hours / 24.0 AS DECIMAL(18,4)) AS median_days
FROM stats
"""

_OLA = """
, o AS (
  SELECT m.*, coalesce(t.days, 5) AS ola_days,
         (m.tat_hours // 24) <= coalesce(t.days, 5) AS met
  FROM m LEFT JOIN ola t ON lower(rtrim(t.frequency)) = lower(rtrim(m.frequency))
),
met AS (
  SELECT tenant, lower(label) AS k, count(*) AS n, count(CASE WHEN met THEN 1 END) AS met_count
  FROM o GROUP BY tenant, lower(label)
)
"""

OLA_REPORT_SQL = _fact_ctes() + _MEASURABLE + _OLA + """
SELECT s.tenant, s.frequency, s.n_files,
       CAST(s.mean_hours / 24.0 AS DECIMAL(18,4)) AS mean_days,
       CAST(s.median_hours / 24.0 AS DECIMAL(18,4)) AS median_days,
       ((x.met_count * 20000 + x.n) // (2 * x.n)) / 100.0 AS met_pct,
       (((x.n - x.met_count) * 20000 + x.n) // (2 * x.n)) / 100.0 AS missed_pct
FROM stats s JOIN met x ON x.tenant = s.tenant AND x.k = s.k
"""

OLA_COMPLIANCE_SQL = _fact_ctes() + _MEASURABLE + _OLA + """
SELECT s.tenant, s.frequency, x.met_count, x.n - x.met_count AS missed_count,
       ((x.met_count * 20000 + x.n) // (2 * x.n)) / 100.0 AS met_pct,
       (((x.n - x.met_count) * 20000 + x.n) // (2 * x.n)) / 100.0 AS missed_pct
FROM stats s JOIN met x ON x.tenant = s.tenant AND x.k = s.k
"""

ATTACH_OLA_SQL = _fact_ctes() + _MEASURABLE + _OLA + """
SELECT tenant, file_path, frequency, tat_hours, ola_days, met FROM o
"""

OLA_BREACH_DETAILS_SQL = _fact_ctes() + _MEASURABLE + _OLA + """
SELECT tenant, frequency, file_path, map_name, tat_hours, ola_days,
       tat_hours // 24 - ola_days AS days_over, load_end
FROM o WHERE NOT met
"""

COVERAGE_CHECK_SQL = _fact_ctes() + """
SELECT tenant, count(DISTINCT lower(rtrim(file_path))) AS distinct_files,
       count(CASE WHEN frequency IS NULL OR frequency = '' THEN 1 END) AS frequency_unknown,
       count(CASE WHEN coalesce(origin_created_at, raw_created_at, split_created_at) IS NULL
                    OR load_end IS NULL THEN 1 END) AS tat_unknown,
       count(CASE WHEN in_path IS NULL THEN 1 END) AS manual_loads
FROM fact GROUP BY tenant
"""

FACT_FANOUT_SQL = _fact_ctes() + """
SELECT tenant, min(file_path) AS file_path, count(*) AS n_rows,
       count(DISTINCT tat_hours) AS n_tat_values, count(DISTINCT frequency) AS n_frequencies
FROM fact GROUP BY tenant, lower(rtrim(file_path)) HAVING count(*) > 1
"""

_STAGED_ALL = "WITH RECURSIVE " + _staging(False)

PREPARE_INVENTORY_SQL = (
    "WITH " + _staging(False).split("ld AS (")[0].rstrip().rstrip(",")
    + "\nSELECT tenant, auto_id, stage, path, folder, file_name, file_size, created_at, modified_at, landed_at FROM inv"
)

COLLAPSE_LOADS_SQL = _STAGED_ALL + """
SELECT tenant, file_path, file_size, source_name, map_name, records_written, load_start, load_end FROM L
"""

PREPARE_STEPS_SQL = _STAGED_ALL + "SELECT * FROM st"
PREPARE_JOBS_SQL = _STAGED_ALL + "SELECT * FROM jb"
PAIR_BY_NAME_SIZE_SQL = _STAGED_ALL + "SELECT * FROM pairs"
TRACE_LINEAGE_SQL = _STAGED_ALL + "SELECT * FROM tr"
LINEAGE_DEEPEST_SQL = _STAGED_ALL + "SELECT * FROM deep"
REPAIR_OUTPUTS_SQL = _STAGED_ALL + "SELECT * FROM rep"

TENANT_READINESS_SQL = """
SELECT t.tenant, t.server_name, t.database_name,
       count(r.routine_name) AS proc_count
FROM tenants t
LEFT JOIN routines r ON r.tenant = t.tenant
     AND lower(rtrim(r.routine_name)) = 'usp_build_turnaround'
     AND lower(rtrim(r.routine_type)) = 'procedure'
WHERE t.active
GROUP BY t.tenant, t.server_name, t.database_name
"""

STEPS_MISSING_OUTPUT_SQL = """
SELECT tenant, dataset_id, function_name, in_folder, in_file_name, out_folder, started_at
FROM step_log
WHERE in_file_name IS NOT NULL AND out_file_name IS NULL
  AND function_name IS NOT NULL AND function_name <> 'Inventory-FTP'
"""

FUNCTIONS_MISSING_OUTPUT_SQL = f"SELECT DISTINCT tenant, function_name FROM ({STEPS_MISSING_OUTPUT_SQL})"

DEDUP_INVENTORY_SQL = "SELECT DISTINCT * FROM inventory"

DAILY_LOAD_VOLUME_SQL = """
SELECT tenant, CAST(load_end AS DATE) AS load_date, count(*) AS attempts,
       count(DISTINCT lower(file_name)) AS files, sum(records_written) AS records
FROM load_log GROUP BY tenant, CAST(load_end AS DATE)
"""

LATE_INVENTORY_RECORDS_SQL = """
SELECT DISTINCT tenant, auto_id, path, created_at, recorded_at,
       date_diff('hour', created_at, recorded_at) AS lag_hours
FROM inventory WHERE recorded_at > created_at + INTERVAL 24 HOUR
"""

VALIDATE_INPUTS_SQL = """
SELECT 'load_log' AS table_name,
       CASE WHEN load_end < load_start THEN 'end_before_start'
            WHEN file_name IS NULL AND source_name IS NULL THEN 'no_path' END AS reason,
       load_id AS row_ref
FROM load_log
WHERE load_end < load_start OR (file_name IS NULL AND source_name IS NULL)
UNION ALL
SELECT 'inventory', 'bad_stage', auto_id FROM inventory
WHERE stage IS NULL OR upper(stage) NOT IN ('FTP', 'RAW', 'SPLIT')
UNION ALL
SELECT 'step_log', 'no_function', CAST(NULL AS BIGINT) FROM step_log WHERE function_name IS NULL
UNION ALL
SELECT 'job_log', 'no_function', CAST(NULL AS BIGINT) FROM job_log WHERE function_name IS NULL
"""

CATALOG_GAPS_SQL = """
WITH det AS (SELECT DISTINCT tenant, dataset_id FROM dataset_details),
am AS (SELECT DISTINCT dd.tenant, dd.dataset_id FROM dataset_details dd
       JOIN maps m ON m.tenant = dd.tenant AND m.detail_id = dd.detail_id WHERE m.active),
g AS (
  SELECT d.tenant, d.dataset_id, d.schedule,
         CASE WHEN det.dataset_id IS NULL THEN 'no_detail'
              WHEN am.dataset_id IS NULL THEN 'no_active_map'
              WHEN rtrim(d.schedule) IS NULL OR rtrim(d.schedule) = '' THEN 'no_schedule'
              WHEN lower(rtrim(d.schedule)) NOT IN ('daily', 'weekly', 'biweekly', 'monthly', 'quarterly', 'adhoc')
                THEN 'unlisted_schedule' END AS problem
  FROM datasets d
  LEFT JOIN det ON det.tenant = d.tenant AND det.dataset_id = d.dataset_id
  LEFT JOIN am ON am.tenant = d.tenant AND am.dataset_id = d.dataset_id)
SELECT * FROM g WHERE problem IS NOT NULL
"""

# Counts the running loads at every start and every midnight.
SERVER_LOAD_PEAKS_SQL = """
WITH s AS (SELECT DISTINCT tenant, rtrim(lower(server_name)) AS k FROM tenants WHERE server_name IS NOT NULL),
r AS (SELECT k, load_start AS a, load_end AS b FROM load_log JOIN s USING (tenant) WHERE load_end > load_start),
m AS (
  SELECT k, a AS moment FROM r
  UNION SELECT k, unnest(generate_series(date_trunc('day', a) + INTERVAL 1 DAY, b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) FROM r
),
n AS (SELECT m.k, moment, count(*) AS n FROM m JOIN r ON r.k = m.k AND a <= moment AND moment < b GROUP BY ALL),
names AS (SELECT rtrim(lower(server_name)) AS k, min(server_name) AS server_name FROM tenants GROUP BY ALL)
SELECT server_name, moment::DATE AS load_date, max(n) AS peak_loads, first(moment ORDER BY n DESC, moment) AS peak_at
FROM n JOIN names USING (k) GROUP BY ALL
"""

TABLE_FRESHNESS_SQL = r"""
WITH t AS (
  SELECT tenant, rtrim(lower(database_name)) AS d, rtrim(lower(table_name)) AS t, database_name, table_name,
    rtrim(replace(replace(replace(lower(regexp_extract(map_name, '[^\\]*$')), '.dtsx', ''), '.tf.xml', ''), '.map.xml', '')) AS k
  FROM maps WHERE active AND table_name IS NOT NULL
),
names AS (SELECT tenant, d, t, min(database_name) AS database_name, min(table_name) AS table_name FROM t GROUP BY ALL),
l AS (
  SELECT tenant, load_end, replace(replace(lower(regexp_extract(map_name, '[^\\]*$')), '.dtsx', ''), '.tf.xml', '') AS part,
    rtrim(CASE WHEN contains(map_name, '\') THEN part ELSE replace(part, '.map.xml', '') END) AS k
  FROM load_log WHERE load_end < '{as_of}'
),
j AS (
  SELECT x.tenant, d, t, load_end, date_diff('hour', lag(load_end) OVER (PARTITION BY x.tenant, d, t ORDER BY load_end), load_end) AS gap
  FROM (SELECT DISTINCT tenant, d, t, k FROM t) x JOIN l ON l.tenant = x.tenant AND l.k = x.k
)
SELECT n.tenant, any_value(database_name) AS database_name, any_value(table_name) AS table_name, max(load_end) AS last_load,
  date_diff('hour', max(load_end), TIMESTAMP '{as_of}') AS age_hours, max(gap) AS longest_gap_hours
FROM names n LEFT JOIN j ON j.tenant = n.tenant AND j.t = n.t AND j.d IS NOT DISTINCT FROM n.d GROUP BY n.tenant, n.d, n.t
"""

# Follows every landed file to all files that steps made of it.
LANDING_COHORTS_SQL = r"""
WITH RECURSIVE e AS (
  SELECT DISTINCT tenant, rtrim(lower(replace(in_folder, '{alias}', '{share}') || '\' || in_file_name)) AS s,
    rtrim(lower(replace(out_folder, '{alias}', '{share}') || '\' || out_file_name)) AS d FROM step_log
),
f AS (
  SELECT tenant, rtrim(lower(replace(path, '{alias}', '{share}'))) AS p,
    min(CASE WHEN created_at > modified_at AND date_diff('day', modified_at, created_at) < 5 THEN modified_at ELSE created_at END) AS landed_at
  FROM inventory WHERE upper(rtrim(stage)) = 'RAW' GROUP BY ALL
),
r AS (SELECT tenant, p, p AS q FROM f UNION SELECT r.tenant, p, d FROM r JOIN e ON e.tenant = r.tenant AND s = q WHERE d IS NOT NULL),
v AS (SELECT tenant, unnest([file_name, source_name]) AS v, load_end FROM load_log),
n AS (SELECT tenant, rtrim(replace(lower(regexp_extract(v, '[^\\]*$')), '_fixed.txt', '')) AS name, min(load_end) AS loaded_at FROM v GROUP BY ALL),
g AS (SELECT r.tenant, p, min(loaded_at) AS loaded_at FROM r JOIN n ON n.tenant = r.tenant AND name = regexp_extract(q, '[^\\]*$') GROUP BY ALL)
SELECT f.tenant, date_trunc('week', landed_at)::DATE AS week_start, count(*) AS n_files,
  count(*) FILTER (loaded_at <= landed_at + INTERVAL 1 DAY) AS within_1_day,
  count(*) FILTER (loaded_at <= landed_at + INTERVAL 5 DAY) AS within_5_days,
  count(*) FILTER (loaded_at <= landed_at + INTERVAL 30 DAY) AS within_30_days, count(*) FILTER (loaded_at IS NULL) AS never_loaded
FROM f LEFT JOIN g USING (tenant, p) GROUP BY ALL
"""

# Follows every loaded file back, one step at a time.
FILE_HISTORY_SQL = r"""
WITH RECURSIVE s AS (
  SELECT tenant, function_name, started_at, rtrim(lower(replace(in_folder, '{alias}', '{share}') || '\' || in_file_name)) AS s,
    rtrim(lower(replace(out_folder, '{alias}', '{share}') || '\' || coalesce(out_file_name, in_file_name))) AS d
  FROM (SELECT * FROM step_log UNION ALL BY NAME SELECT * FROM relay_log)
),
a AS (
  SELECT *, CASE WHEN length(rtrim(source_name)) > length(rtrim(file_name)) THEN source_name ELSE file_name END AS p
  FROM load_log WHERE load_start BETWEEN '{start}' AND '{end}'
),
l AS (SELECT *, rtrim(lower(replace(p, '{alias}', '{share}'))) AS f FROM a WHERE NOT contains(lower(p), 'sunset')),
r AS (
  SELECT tenant, f, unnest([f, rtrim(replace(f, '_fixed.txt', ''))]) AS q FROM l
  UNION SELECT r.tenant, f, s FROM r JOIN s ON s.tenant = r.tenant AND d = q WHERE s IS NOT NULL
),
i AS (SELECT tenant, rtrim(lower(replace(path, '{alias}', '{share}'))) AS q, created_at, stage FROM inventory)
SELECT r.tenant, f AS file_path, 'landed' AS event, created_at AS happened_at, q AS path, stage AS detail FROM (SELECT DISTINCT * FROM r) r JOIN i USING (tenant, q)
UNION SELECT r.tenant, f, 'step', started_at, q, function_name FROM r JOIN s ON s.tenant = r.tenant AND d = q
UNION SELECT tenant, f, 'loaded', load_end, f, map_name FROM l
"""


def all_queries() -> dict[str, str]:
    """Query name to unrendered SQL."""
    return {
        "active_tenants": ACTIVE_TENANTS_SQL,
        "build_catalog": BUILD_CATALOG_SQL,
        "dataset_schedules": DATASET_SCHEDULES_SQL,
        "prepare_inventory": PREPARE_INVENTORY_SQL,
        "collapse_loads": COLLAPSE_LOADS_SQL,
        "prepare_steps": PREPARE_STEPS_SQL,
        "prepare_jobs": PREPARE_JOBS_SQL,
        "pair_by_name_size": PAIR_BY_NAME_SIZE_SQL,
        "trace_lineage": TRACE_LINEAGE_SQL,
        "lineage_deepest": LINEAGE_DEEPEST_SQL,
        "repair_outputs": REPAIR_OUTPUTS_SQL,
        "turnaround_fact": TURNAROUND_FACT_SQL,
        "turnaround_fact_weekend": TURNAROUND_FACT_WEEKEND_SQL,
        "lineage_root_origin": LINEAGE_ROOT_ORIGIN_SQL,
        "measurable_turnaround": MEASURABLE_TURNAROUND_SQL,
        "frequency_summary": FREQUENCY_SUMMARY_SQL,
        "mean_turnaround": MEAN_TURNAROUND_SQL,
        "median_turnaround": MEDIAN_TURNAROUND_SQL,
        "attach_ola": ATTACH_OLA_SQL,
        "ola_report": OLA_REPORT_SQL,
        "ola_compliance": OLA_COMPLIANCE_SQL,
        "ola_breach_details": OLA_BREACH_DETAILS_SQL,
        "coverage_check": COVERAGE_CHECK_SQL,
        "fact_fanout": FACT_FANOUT_SQL,
        "tenant_readiness": TENANT_READINESS_SQL,
        "steps_missing_output": STEPS_MISSING_OUTPUT_SQL,
        "functions_missing_output": FUNCTIONS_MISSING_OUTPUT_SQL,
        "dedup_inventory": DEDUP_INVENTORY_SQL,
        "daily_load_volume": DAILY_LOAD_VOLUME_SQL,
        "late_inventory_records": LATE_INVENTORY_RECORDS_SQL,
        "validate_inputs": VALIDATE_INPUTS_SQL,
        "catalog_gaps": CATALOG_GAPS_SQL,
    }


def rendered(settings: Settings) -> dict[str, str]:
    """Query name to SQL ready to run for ``settings``."""
    return {name: render(sql, settings) for name, sql in all_queries().items()}
