"""Reference SQL (DuckDB dialect) stating what several operators return, over views named like
the landed tables. The tests run each statement beside the Spark job and compare the rows.

Each is written independently of the Spark plan: adjacency by capture rank and self-joins
instead of `lag`, and plain aggregates instead of windows where that is natural.
"""

from __future__ import annotations

from ..functions import lookups


def _list(names) -> str:
    return ", ".join("'" + n.replace("'", "''") + "'" for n in names)


TOP_WAITS_SQL = f"""
WITH w AS (
  SELECT DISTINCT ON (server_name, check_date, wait_type) server_name, check_date, wait_type, waiting_tasks_count,
         wait_time_ms
  FROM wait_samples WHERE wait_type NOT IN ({_list(lookups.TOP_WAITS_IGNORED)})),
r AS (
  SELECT *, row_number() OVER (PARTITION BY server_name, check_date ORDER BY wait_time_ms DESC, wait_type) AS wait_rank,
         sum(wait_time_ms) OVER (PARTITION BY server_name, check_date) AS total
  FROM w)
SELECT server_name, check_date, CAST(wait_rank AS INTEGER) AS wait_rank, wait_type, wait_time_ms,
       CASE WHEN total <> 0 THEN round(CAST(wait_time_ms AS DECIMAL(38,6)) * 100 / total, 1) END AS pct_wait_time,
       waiting_tasks_count,
       CASE WHEN waiting_tasks_count > 0 THEN round(CAST(wait_time_ms AS DECIMAL(38,6)) / waiting_tasks_count, 1)
            ELSE 0 END AS avg_wait_ms
FROM r WHERE wait_rank <= 25
"""

WAIT_PARETO_SQL = f"""
WITH w AS (
  SELECT DISTINCT ON (server_name, check_date, wait_type) server_name, check_date, wait_type, waiting_tasks_count,
         wait_time_ms, signal_wait_time_ms
  FROM wait_samples WHERE wait_type NOT IN ({_list(lookups.PARETO_IGNORED)})),
r AS (
  SELECT *, row_number() OVER (PARTITION BY server_name, check_date ORDER BY wait_time_ms DESC, wait_type) AS wait_rank,
         sum(wait_time_ms) OVER (PARTITION BY server_name, check_date) AS total
  FROM w),
k AS (
  SELECT a.*, coalesce((SELECT sum(b.wait_time_ms) FROM r b WHERE b.server_name = a.server_name
                        AND b.check_date = a.check_date AND b.wait_rank < a.wait_rank), 0) AS preceding
  FROM r a)
SELECT server_name, check_date, CAST(wait_rank AS INTEGER) AS wait_rank, wait_type,
       round(wait_time_ms / 1000.0, 2) AS wait_s,
       round((wait_time_ms - signal_wait_time_ms) / 1000.0, 2) AS resource_s,
       round(signal_wait_time_ms / 1000.0, 2) AS signal_s,
       waiting_tasks_count AS wait_count,
       CASE WHEN total <> 0 THEN round(100.0 * wait_time_ms / total, 2) END AS percentage,
       CASE WHEN waiting_tasks_count <> 0 THEN round(wait_time_ms / 1000.0 / waiting_tasks_count, 4) END AS avg_wait_s,
       CASE WHEN waiting_tasks_count <> 0 THEN round((wait_time_ms - signal_wait_time_ms) / 1000.0 / waiting_tasks_count, 4)
            END AS avg_res_s,
       CASE WHEN waiting_tasks_count <> 0 THEN round(signal_wait_time_ms / 1000.0 / waiting_tasks_count, 4) END AS avg_sig_s
FROM k WHERE wait_rank = 1 OR 100 * preceding < 95 * total
"""

_CAPS = """
caps AS (
  SELECT server_name, check_date, dense_rank() OVER (PARTITION BY server_name ORDER BY check_date) AS rk
  FROM (SELECT DISTINCT server_name, check_date FROM {table}))
"""

CAPTURE_GAPS_SQL = """
WITH """ + _CAPS.format(table="wait_samples") + """
SELECT a.server_name, a.check_date AS gap_start, b.check_date AS gap_end,
       date_diff('minute', a.check_date, b.check_date) AS gap_minutes
FROM caps a JOIN caps b ON a.server_name = b.server_name AND b.rk = a.rk + 1
WHERE date_diff('minute', a.check_date, b.check_date) > 60
"""

SAMPLE_PAIRS_SQL = """
WITH w AS (SELECT DISTINCT ON (server_name, check_date, wait_type) * FROM wait_samples),
""" + _CAPS.format(table="wait_samples") + """,
wr AS (SELECT w.*, caps.rk FROM w JOIN caps USING (server_name, check_date))
SELECT c.server_name, c.check_date, p.check_date AS previous_check_date, c.wait_type,
       p.wait_time_ms AS prev_wait_ms, c.wait_time_ms AS wait_ms, c.wait_time_ms - p.wait_time_ms AS delta_wait_ms,
       c.waiting_tasks_count - p.waiting_tasks_count AS delta_tasks,
       c.signal_wait_time_ms - p.signal_wait_time_ms AS delta_signal_ms,
       date_diff('second', p.check_date, c.check_date) AS secs
FROM wr c JOIN wr p ON c.server_name = p.server_name AND c.wait_type = p.wait_type AND c.rk = p.rk + 1
"""

WAIT_OBSERVATION_PERIOD_SQL = f"""
WITH caps AS (
  SELECT DISTINCT w.server_name, w.check_date, s.start_time
  FROM (SELECT DISTINCT server_name, check_date FROM wait_samples) w
  JOIN (SELECT DISTINCT ON (server_name, check_date) server_name, check_date, start_time FROM server_snapshots) s
    USING (server_name, check_date)),
sl AS (
  SELECT server_name, check_date, max(wait_time_ms) AS top_sleeper_ms FROM wait_samples
  WHERE wait_type IN ({_list(lookups.ALWAYS_RUNNING_WAITS)}) GROUP BY 1, 2),
j AS (
  SELECT caps.server_name, caps.check_date, date_diff('minute', start_time, caps.check_date) * 60000 AS uptime_ms,
         top_sleeper_ms
  FROM caps LEFT JOIN sl USING (server_name, check_date))
SELECT server_name, check_date, uptime_ms, top_sleeper_ms,
       coalesce(uptime_ms * 9 > top_sleeper_ms * 10, false) AS counters_cleared,
       CASE WHEN coalesce(uptime_ms * 9 > top_sleeper_ms * 10, false) THEN greatest(top_sleeper_ms, 1)
            ELSE uptime_ms END AS period_ms
FROM j
"""

FILE_SPACE_SQL = """
WITH f AS (SELECT DISTINCT ON (server_name, check_date, database_id, file_id) * FROM file_samples),
g AS (
  SELECT *, CASE WHEN size // 128 = 0 THEN 1 ELSE size // 128 END AS total_mb, space_used // 128 AS used_mb FROM f)
SELECT server_name, check_date, database_id, file_id, database_name, file_logical_name, type, total_mb, used_mb,
       total_mb - used_mb AS free_mb, CAST(ceil(100.0 * (total_mb - used_mb) / total_mb) AS BIGINT) AS free_pct,
       CASE WHEN is_percent_growth THEN growth ELSE growth * 8 // 1024 END AS growth_value,
       CASE WHEN is_percent_growth THEN '%' ELSE 'MB' END AS growth_unit,
       CASE WHEN max_size IN (-1, 268435456) THEN NULL ELSE max_size // 128 END AS max_size_mb
FROM g
"""

DATABASE_SPACE_SQL = """
WITH f AS (SELECT DISTINCT ON (server_name, check_date, database_id, file_id) * FROM file_samples),
g AS (
  SELECT *, CASE WHEN size // 128 = 0 THEN 1 ELSE size // 128 END AS total_mb, space_used // 128 AS used_mb FROM f),
a AS (
  SELECT server_name, check_date, database_id, max(database_name) AS database_name,
    sum(total_mb) AS total_mb,
    CASE WHEN count(*) = count(used_mb) THEN sum(used_mb) END AS used_mb,
    CASE WHEN count(*) = count(used_mb) THEN sum(total_mb - used_mb) END AS free_mb,
    sum(total_mb) FILTER (WHERE type = 0) AS data_total_mb,
    CASE WHEN count(*) FILTER (WHERE type = 0) = count(used_mb) FILTER (WHERE type = 0)
         THEN sum(used_mb) FILTER (WHERE type = 0) END AS data_used_mb,
    CASE WHEN count(*) FILTER (WHERE type = 0) = count(used_mb) FILTER (WHERE type = 0)
         THEN sum(total_mb - used_mb) FILTER (WHERE type = 0) END AS data_free_mb,
    sum(total_mb) FILTER (WHERE type = 1) AS log_total_mb,
    CASE WHEN count(*) FILTER (WHERE type = 1) = count(used_mb) FILTER (WHERE type = 1)
         THEN sum(used_mb) FILTER (WHERE type = 1) END AS log_used_mb,
    CASE WHEN count(*) FILTER (WHERE type = 1) = count(used_mb) FILTER (WHERE type = 1)
         THEN sum(total_mb - used_mb) FILTER (WHERE type = 1) END AS log_free_mb,
    count(*) FILTER (WHERE type = 0) AS nd, count(*) FILTER (WHERE type = 1) AS nl
  FROM g GROUP BY 1, 2, 3)
SELECT server_name, check_date, database_id, database_name, total_mb, used_mb, free_mb, data_total_mb, data_used_mb,
       data_free_mb, log_total_mb, log_used_mb, log_free_mb,
       CAST(ceil(100.0 * data_free_mb / data_total_mb) AS BIGINT) AS data_free_pct,
       CAST(ceil(100.0 * log_free_mb / log_total_mb) AS BIGINT) AS log_free_pct
FROM a WHERE nd > 0 AND nl > 0
"""

VLF_COUNTS_SQL = """
SELECT server_name, check_date, database_name, file_id, count(*) FILTER (WHERE status = 0) AS free_vlfs,
       count(*) FILTER (WHERE status <> 0) AS used_vlfs, count(*) AS total_vlfs
FROM log_segments GROUP BY 1, 2, 3, 4
"""

FILE_DELTAS_SQL = """
WITH f AS (SELECT DISTINCT ON (server_name, check_date, database_id, file_id) * FROM file_samples),
""" + _CAPS.format(table="file_samples") + """,
fr AS (SELECT f.*, caps.rk FROM f JOIN caps USING (server_name, check_date)),
d AS (
  SELECT c.server_name, c.check_date, p.check_date AS previous_check_date, c.database_id, c.file_id,
         c.database_name, c.type, date_diff('second', p.check_date, c.check_date) AS secs,
         date_diff('minute', p.check_date, c.check_date) AS mins,
         (c.size - p.size) / 128.0 AS size_growth_mb,
         c.num_of_reads - p.num_of_reads AS delta_reads, c.io_stall_read_ms - p.io_stall_read_ms AS delta_read_stall_ms,
         (c.bytes_read - p.bytes_read) / 1048576.0 AS read_mb,
         c.num_of_writes - p.num_of_writes AS delta_writes,
         c.io_stall_write_ms - p.io_stall_write_ms AS delta_write_stall_ms,
         (c.bytes_written - p.bytes_written) / 1048576.0 AS write_mb
  FROM fr c JOIN fr p ON c.server_name = p.server_name AND c.database_id = p.database_id AND c.file_id = p.file_id
   AND c.rk = p.rk + 1)
SELECT server_name, check_date, previous_check_date, database_id, file_id, database_name, type, secs, size_growth_mb,
       delta_reads, delta_read_stall_ms, read_mb,
       CASE WHEN delta_reads = 0 THEN 0 ELSE delta_read_stall_ms // delta_reads END AS avg_read_stall_ms,
       delta_writes, delta_write_stall_ms, write_mb,
       CASE WHEN delta_writes = 0 THEN 0 ELSE delta_write_stall_ms // delta_writes END AS avg_write_stall_ms
FROM d WHERE mins BETWEEN 1 AND 60 AND delta_reads >= 0 AND delta_writes >= 0
"""

COUNTER_DELTAS_SQL = """
WITH t AS (
  SELECT DISTINCT server_name, check_date, rtrim(object_name) AS object_name, rtrim(counter_name) AS counter_name,
         rtrim(instance_name) AS instance_name, cntr_value, cntr_type FROM counter_samples),
""" + _CAPS.format(table="counter_samples") + """,
tr AS (SELECT t.*, caps.rk FROM t JOIN caps USING (server_name, check_date) WHERE instance_name IS NOT NULL)
SELECT c.server_name, c.check_date, p.check_date AS previous_check_date, c.object_name, c.counter_name,
       c.instance_name, c.cntr_type, c.cntr_value AS value, p.cntr_value AS previous_value,
       c.cntr_value - p.cntr_value AS delta,
       (c.cntr_value - p.cntr_value) / date_diff('second', p.check_date, c.check_date) AS per_second
FROM tr c JOIN tr p ON c.server_name = p.server_name AND c.object_name = p.object_name
 AND c.counter_name = p.counter_name AND c.instance_name = p.instance_name AND c.rk = p.rk + 1
WHERE date_diff('minute', p.check_date, c.check_date) BETWEEN 1 AND 60
"""

SERVER_RESTARTS_SQL = """
WITH s AS (SELECT DISTINCT ON (server_name, check_date) server_name, check_date, start_time FROM server_snapshots),
r AS (SELECT *, row_number() OVER (PARTITION BY server_name ORDER BY check_date) AS rk FROM s)
SELECT c.server_name, c.start_time AS restart_time, c.check_date AS detected_at, p.start_time AS previous_start_time,
       date_diff('second', p.check_date, c.start_time) AS downtime_s
FROM r c JOIN r p ON c.server_name = p.server_name AND c.rk = p.rk + 1
WHERE c.start_time <> p.start_time
"""

BACKUP_COVERAGE_SQL = """
WITH latest AS (SELECT server_name, max(check_date) AS now FROM database_states GROUP BY 1),
d AS (
  SELECT DISTINCT ON (s.server_name, s.database_id) s.*, latest.now
  FROM database_states s JOIN latest ON s.server_name = latest.server_name AND s.check_date = latest.now
  WHERE lower(s.name) <> 'tempdb'),
b AS (SELECT DISTINCT ON (server_name, backup_set_id) * FROM backup_history
      ORDER BY server_name, backup_set_id, check_date),
agg AS (
  SELECT d.server_name, d.database_id,
         max(b.backup_finish_date) FILTER (WHERE b.type = 'D') AS last_full,
         max(b.backup_finish_date) FILTER (WHERE b.type = 'L') AS last_log
  FROM d LEFT JOIN b ON b.server_name = d.server_name AND lower(b.database_name) = lower(d.name)
   AND b.backup_finish_date <= d.now
  GROUP BY 1, 2)
SELECT d.server_name, d.database_id, d.name AS database_name, d.recovery_model, agg.last_full, agg.last_log,
       date_diff('second', agg.last_full, d.now) // 3600 AS hours_since_full,
       date_diff('second', agg.last_log, d.now) // 3600 AS hours_since_log
FROM d JOIN agg USING (server_name, database_id)
"""

FAILED_LOGIN_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT ON (server_name, event_sequence) * FROM trace_events WHERE event_class = 20
           ORDER BY server_name, event_sequence, check_date)
SELECT server_name, CAST(start_time AS DATE) AS day, login_name, count(*) AS failures,
       count(DISTINCT CASE WHEN regexp_matches(text_data, '\\[CLIENT: [^\\]]*\\]')
                           THEN regexp_extract(text_data, '\\[CLIENT: ([^\\]]*)\\]', 1) END) AS clients,
       min(start_time) AS first_at, max(start_time) AS last_at
FROM e GROUP BY 1, 2, 3
"""

CONNECTION_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM active_requests WHERE database_id > 0),
n AS (SELECT server_name, database_id, arg_max(name, check_date) AS database_name FROM database_states GROUP BY 1, 2)
SELECT r.server_name, r.check_date, r.database_id, n.database_name, r.login_name, count(*) AS connections
FROM r LEFT JOIN n USING (server_name, database_id)
GROUP BY 1, 2, 3, 4, 5
"""

TRACE_FINDINGS_SQL = """
WITH now AS (SELECT server_name, max(check_date) AS check_date FROM trace_events GROUP BY 1),
e AS (
  SELECT DISTINCT ON (t.server_name, t.event_sequence) t.* EXCLUDE (check_date), now.check_date
  FROM trace_events t JOIN now USING (server_name) ORDER BY t.server_name, t.event_sequence, t.check_date),
w AS (SELECT * FROM e WHERE start_time >= check_date - INTERVAL 30 DAY),
f150 AS (
  SELECT server_name, check_date, 150 AS check_id, 50 AS priority, NULL AS database_name, count(*) AS details_int
  FROM w WHERE event_class = 22 AND severity >= 17 GROUP BY 1, 2),
f151 AS (
  SELECT server_name, check_date, 151, 50, database_name, count(*)
  FROM w WHERE event_class IN (92, 93) AND duration > 15000000 GROUP BY 1, 2, 5 HAVING count(*) > 1),
f206 AS (
  SELECT server_name, check_date, 206, 10, database_name, (sum(duration) // count(*)) // 1000000
  FROM w WHERE event_class IN (94, 95) AND duration IS NOT NULL GROUP BY 1, 2, 5
  HAVING (sum(duration) // count(*)) // 1000000 > 5)
SELECT server_name, check_date, CAST(check_id AS INTEGER) AS check_id, CAST(priority AS INTEGER) AS priority,
       database_name, details_int FROM (SELECT * FROM f150 UNION ALL SELECT * FROM f151 UNION ALL SELECT * FROM f206)
"""

TEMPDB_LAYOUT_SQL = """
WITH latest AS (SELECT server_name, max(check_date) AS check_date FROM file_samples GROUP BY 1),
f AS (
  SELECT DISTINCT ON (f.server_name, f.database_id, f.file_id) f.*
  FROM file_samples f JOIN latest USING (server_name, check_date) WHERE f.database_id = 2 AND f.type = 0),
g AS (SELECT server_name, check_date, count(*) AS n, max(size) - min(size) AS spread, min(database_name) AS db
      FROM f GROUP BY 1, 2)
SELECT server_name, check_date, 40 AS check_id, db AS database_name, n AS details_int FROM g WHERE n = 1
UNION ALL SELECT server_name, check_date, 175, db, n FROM g WHERE n > 16
UNION ALL SELECT server_name, check_date, 183, db, spread // 128 FROM g WHERE spread > 131072
"""

MEMORY_AUDIT_SQL = """
WITH ls AS (SELECT server_name, max(check_date) AS check_date FROM server_snapshots GROUP BY 1),
s AS (SELECT DISTINCT ON (s.server_name) s.* FROM server_snapshots s JOIN ls USING (server_name, check_date)),
lc AS (SELECT server_name, max(check_date) AS check_date FROM config_values GROUP BY 1),
m AS (SELECT c.server_name, max(c.value_in_use) AS max_mb FROM config_values c JOIN lc USING (server_name, check_date)
      WHERE lower(trim(c.name)) = 'max server memory (mb)' GROUP BY 1),
j AS (SELECT s.*, m.max_mb FROM s LEFT JOIN m USING (server_name))
SELECT server_name, check_date, 50 AS check_id, max_mb AS details_int FROM j WHERE max_mb * 1024 > total_physical_memory_kb
UNION ALL SELECT server_name, check_date, 51, available_physical_memory_kb FROM j
 WHERE available_physical_memory_kb < 262144
UNION ALL SELECT server_name, check_date, 165, available_physical_memory_kb FROM j
 WHERE total_physical_memory_kb > 20480000000 AND available_physical_memory_kb * 10 >= total_physical_memory_kb * 3
   AND NOT contains(coalesce(edition, ''), 'Standard')
"""

CONFIG_CHANGE_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT ON (server_name, check_date, configuration_id) * FROM config_values),
""" + _CAPS.format(table="config_values") + """,
cr AS (SELECT c.*, caps.rk FROM c JOIN caps USING (server_name, check_date))
SELECT a.server_name, a.check_date, a.configuration_id, 'changed' AS kind, trim(a.name) AS name,
       b.value_in_use AS old_value, a.value_in_use AS new_value
FROM cr a JOIN cr b ON a.server_name = b.server_name AND a.configuration_id = b.configuration_id AND a.rk = b.rk + 1
WHERE a.value_in_use <> b.value_in_use
UNION ALL
SELECT server_name, check_date, configuration_id, 'pending', trim(name), NULL, value FROM c WHERE value <> value_in_use
"""

WORKLOAD_HOURLY_SQL = """
WITH q AS (SELECT DISTINCT ON (server_name, check_date, sql_handle, plan_handle, statement_start_offset,
                               statement_end_offset, plan_generation_num) * FROM query_stat_samples),
""" + _CAPS.format(table="query_stat_samples") + """,
qr AS (SELECT q.*, caps.rk FROM q JOIN caps USING (server_name, check_date)),
d AS (
  SELECT c.server_name, date_trunc('hour', c.check_date) AS hour,
         greatest(c.execution_count - p.execution_count, 0) AS de,
         greatest(c.total_worker_time - p.total_worker_time, 0) AS dc,
         greatest(c.total_elapsed_time - p.total_elapsed_time, 0) AS dl,
         greatest(c.total_logical_reads - p.total_logical_reads, 0) AS dr,
         c.execution_count - p.execution_count AS raw_e
  FROM qr c JOIN qr p ON c.server_name = p.server_name AND c.sql_handle = p.sql_handle AND c.plan_handle = p.plan_handle
   AND c.statement_start_offset = p.statement_start_offset AND c.statement_end_offset = p.statement_end_offset
   AND c.plan_generation_num = p.plan_generation_num AND c.rk = p.rk + 1)
SELECT server_name, hour, sum(de) AS executions, sum(dc) AS cpu_us, sum(dl) AS elapsed_us, sum(dr) AS logical_reads,
       count(*) FILTER (WHERE raw_e > 0) AS statements
FROM d GROUP BY 1, 2
"""

PLAN_VARIETY_SQL = """
WITH g AS (
  SELECT server_name, check_date, query_hash, database_id, count(DISTINCT plan_handle) AS plans
  FROM query_stat_samples GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT plan_handle) > 50),
r AS (SELECT *, row_number() OVER (PARTITION BY server_name, check_date ORDER BY plans DESC, hex(query_hash)) AS rn FROM g)
SELECT server_name, check_date, query_hash, database_id, plans FROM r WHERE rn = 1
"""

DATABASE_CONFIG_DRIFT_SQL = """
WITH latest AS (SELECT server_name, max(check_date) AS check_date FROM database_states GROUP BY 1),
d AS (SELECT DISTINCT ON (s.server_name, s.database_id) s.* FROM database_states s JOIN latest USING (server_name, check_date)
      WHERE s.database_id > 4),
o AS (
  SELECT server_name, check_date, name, 132 AS check_id, 'snapshot_isolation_state' AS subject,
         CAST(snapshot_isolation_state AS VARCHAR) AS v, snapshot_isolation_state IS NULL OR snapshot_isolation_state <> 0 AS f
  FROM d
  UNION ALL SELECT server_name, check_date, name, 133, 'is_read_committed_snapshot_on', CAST(is_read_committed_snapshot_on AS VARCHAR),
         coalesce(is_read_committed_snapshot_on, true) FROM d
  UNION ALL SELECT server_name, check_date, name, 137, 'is_trustworthy_on', CAST(is_trustworthy_on AS VARCHAR),
         coalesce(is_trustworthy_on, true) FROM d
  UNION ALL SELECT server_name, check_date, name, 138, 'is_parameterization_forced', CAST(is_parameterization_forced AS VARCHAR),
         coalesce(is_parameterization_forced, true) FROM d
  UNION ALL SELECT server_name, check_date, name, 140, 'is_cdc_enabled', CAST(is_cdc_enabled AS VARCHAR),
         coalesce(is_cdc_enabled, true) FROM d
  UNION ALL SELECT server_name, check_date, name, 142, 'target_recovery_time_in_seconds',
         CAST(target_recovery_time_in_seconds AS VARCHAR),
         target_recovery_time_in_seconds IS NULL OR target_recovery_time_in_seconds NOT IN (0, 60) FROM d
  UNION ALL SELECT server_name, check_date, name, 143, 'delayed_durability', CAST(delayed_durability AS VARCHAR),
         delayed_durability IS NULL OR delayed_durability <> 0 FROM d)
SELECT server_name, check_date, CAST(check_id AS INTEGER) AS check_id, name AS database_name, subject,
       coalesce(v, 'null') AS details
FROM o WHERE f
"""

FLEET_QUERY_PARETO_SQL = """
WITH begun AS (SELECT server_name, min(check_date) AS begun FROM query_stat_samples GROUP BY 1),
plans AS (
  SELECT server_name, query_hash, creation_time, max(total_worker_time) AS cpu, min(total_worker_time) AS cpu0,
         max(execution_count) AS n, min(execution_count) AS n0, max(total_logical_reads) AS r, min(total_logical_reads) AS r0
  FROM query_stat_samples
  GROUP BY server_name, query_hash, creation_time, sql_handle, plan_handle, statement_start_offset, statement_end_offset, plan_generation_num),
shapes AS (
  SELECT query_hash, CAST(sum(CASE WHEN creation_time <= begun THEN cpu - cpu0 ELSE cpu END) AS BIGINT) AS cpu_us,
         CAST(sum(CASE WHEN creation_time <= begun THEN n - n0 ELSE n END) AS BIGINT) AS executions,
         CAST(sum(CASE WHEN creation_time <= begun THEN r - r0 ELSE r END) AS BIGINT) AS logical_reads,
         count(*) AS plans, count(DISTINCT server_name) AS servers
  FROM plans JOIN begun USING (server_name) GROUP BY 1),
ranked AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS cost_rank, sum(cpu_us) OVER () AS total, sum(cpu_us) OVER w - cpu_us AS preceding
  FROM shapes WINDOW w AS (ORDER BY cpu_us DESC, query_hash ROWS UNBOUNDED PRECEDING))
SELECT query_hash, cost_rank, cpu_us, 100.0 * cpu_us / total AS pct, executions, logical_reads, plans, servers
FROM ranked WHERE preceding * 100 < total * 95
"""
