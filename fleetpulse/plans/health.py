"""End-to-end runs: the point-in-time audit and the sampled triage over a whole fleet.

Both are lazy unions of rule families, so Spark plans them as one job; inputs shared by several
families (the latest captures of each table) are computed from the same scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.findings import union_findings, with_suite
from ..operators import audit as A
from ..operators import counters as C
from ..operators import cpu as CPU
from ..operators import files as FL
from ..operators import reporting as R
from ..operators import sampled as SM
from ..operators import sessions as SS
from ..operators import servers as SV
from ..operators import waits as W
from ..operators import workload as Q
from ..operators.pairs import latest_capture
from ..sources.telemetry import Telemetry


def core_audit_findings(t: Telemetry, share_latest: bool = True) -> DataFrame:
    """The audit families whose output is fully specified, as one findings table (suite 'audit').

    Like the whole audit, they share each server's latest captures and one pass over the trace.
    """
    latest = shared_latest(t, CORE_LATEST_TABLES) if share_latest else {name: t[name] for name in CORE_LATEST_TABLES}
    events = A.audited_events(t.trace_events).checkpoint() if share_latest and can_share(t) else None
    dbs, files = latest["database_states"], latest["file_samples"]
    parts = [
        A.backup_freshness(dbs, t.backup_history, t.file_samples),
        A.database_config_drift(dbs),
        FL.tempdb_layout(files),
        FL.storage_health(files),
        A.memory_audit(latest["server_snapshots"], latest["config_values"]),
        A.trace_findings(t.trace_events, events),
        A.admin_command_findings(t.trace_events, events),
        Q.plan_pattern_findings(t.query_stat_samples, t.database_states),
    ]
    return with_suite(union_findings(parts), "audit")


CORE_LATEST_TABLES = ("server_snapshots", "database_states", "config_values", "file_samples")
SHARED_LATEST_TABLES = (*CORE_LATEST_TABLES, "wait_samples")


def can_share(t: Telemetry) -> bool:
    """Whether the session names a shared folder for checkpoints; Spark is told of it if need be."""
    sc = t.spark.sparkContext
    if sc.getCheckpointDir() is None:
        named = t.spark.conf.get("spark.checkpoint.dir", None)
        if not named:
            return False
        sc.setCheckpointDir(named)
    return True


def shared_latest(t: Telemetry, tables: tuple[str, ...] = SHARED_LATEST_TABLES) -> dict[str, DataFrame]:
    """Each server's latest capture of the tables that most audit families read,
    computed once per run and checkpointed to the shared folder.

    Without it every family finds the latest capture on its own, and because each prunes other
    columns no exchange is reused: one scan of each table per family. The latest capture is one
    capture per server, small next to the history, and the checkpoint cuts its lineage.
    """
    if not can_share(t):
        # No shared folder named: same results, each family reads the tables itself.
        return {name: t[name] for name in tables}
    return {name: latest_capture(t[name]).checkpoint() for name in tables}


def audit_findings(t: Telemetry, plan_cache: bool = False, server_info: bool = False,
                   share_latest: bool = True) -> DataFrame:
    """Every audit rule family over each server's latest captures.

    Families that only read the latest capture of the snapshot, database-state and setting tables
    get the shared latest rows; those that also read older captures (uptime joins of the lifetime
    waits, log sizes before a state capture, database names, the inventory) get the whole tables.
    The trace, the largest table, is read once for all of its rules.
    """
    latest = shared_latest(t) if share_latest else {name: t[name] for name in SHARED_LATEST_TABLES}
    snaps, dbs, cfgs = latest["server_snapshots"], latest["database_states"], latest["config_values"]
    files = latest["file_samples"]
    events = A.audited_events(t.trace_events).checkpoint() if share_latest and can_share(t) else None
    parts = [
        A.backup_freshness(dbs, t.backup_history, t.file_samples),
        A.backup_practices(t.backup_history, files, cfgs, dbs),
        A.security_audit(dbs),
        A.database_settings(dbs),
        A.server_config_drift(cfgs, snaps),
        A.database_config_drift(dbs),
        A.file_layout(files, t.log_segments, dbs, snaps),
        FL.tempdb_layout(files),
        FL.storage_health(files),
        A.memory_audit(snaps, cfgs),
        A.topology_audit(snaps),
        A.wait_audit(latest["wait_samples"], t.server_snapshots),
        A.build_audit(snaps, dbs),
        A.service_audit(snaps),
        A.trace_findings(t.trace_events, events),
        A.admin_command_findings(t.trace_events, events),
        A.job_audit(t.trace_events, events),
        A.transaction_audit(t.counter_samples, snaps, t.active_requests),
    ]
    if plan_cache:
        parts += [Q.plan_pattern_findings(t.query_stat_samples, t.database_states),
                  Q.plan_cache_audit(t.query_stat_samples, cfgs)]
    if server_info:
        parts.append(SV.fleet_inventory(t.server_snapshots, t.config_values, t.file_samples, t.trace_events))
    return with_suite(union_findings(parts), "audit")


def audit_health_check(t: Telemetry, plan_cache: bool = True, server_info: bool = True,
                       skips: DataFrame | None = None, lo: int | None = None, hi: int | None = None,
                       summary: bool = False) -> DataFrame:
    """The whole audit: rule families, suppression, priority band, optional summary, report order."""
    f = audit_findings(t, plan_cache, server_info)
    f = R.suppress_findings(f, skips, t.server_snapshots)
    f = R.filter_findings(f, lo, hi)
    if summary:
        f = R.summarize_findings(f).drop("n")
    return R.rank_findings(f)


def sampled_findings(t: Telemetry, expert: bool = False, latency_ms: int = 100) -> DataFrame:
    """Every sampled rule family for each capture and the server's previous capture.

    What several families read is computed once: the wait findings, which also decide which slow files count, and the few
    performance counters of each capture that rules look at.
    """
    wf, growth, memory = W.wait_findings(t.wait_samples), C.capture_growth(t.counter_samples), SM.memory_counters(t.counter_samples)
    if can_share(t):
        wf, growth, memory = wf.checkpoint(), growth.checkpoint(), memory.checkpoint()
    parts = [
        SS.maintenance_activity(t.active_requests, t.file_samples, t.backup_history, t.database_states),
        SS.session_problems(t.active_requests, t.server_snapshots, t.database_states),
        SM.memory_pressure(t.counter_samples, t.config_values, t.server_snapshots, t.active_requests,
                           t.query_stat_samples, memory=memory),
        CPU.cpu_findings(t.cpu_ring_records, t.server_snapshots, t.wait_samples),
        wf,
        FL.slow_file_findings(t.file_samples, wf, latency_ms),
        C.counter_findings(t.counter_samples, growth),
        SM.server_vitals(t.counter_samples, t.wait_samples, t.server_snapshots, t.file_samples, expert, growth),
        Q.query_findings(t.query_stat_samples, t.database_states),
    ]
    return with_suite(union_findings(parts), "sampled")


def sampled_triage(t: Telemetry, expert: bool = False, server_info: bool = True, latency_ms: int = 100,
                   lo: int | None = None, hi: int | None = None) -> DataFrame:
    """The sampled triage: all sampled families, the priority filter, then report order."""
    f = R.filter_findings(sampled_findings(t, expert, latency_ms), lo, hi, server_info)
    return R.rank_findings(f)


def latest_snapshot_probes(t: Telemetry) -> DataFrame:
    """One probe per server at its latest snapshot: 'what did the audit say around now?'."""
    return t.server_snapshots.groupBy("server_name").agg(F.max("check_date").alias("probe_time"))


def restart_messages(t: Telemetry) -> DataFrame:
    """Annotations derived from the snapshots: one logged message per detected service restart."""
    r = SV.server_restarts(t.server_snapshots)
    return r.select(
        "server_name", F.col("detected_at").alias("check_date"),
        F.concat(F.lit("Service restarted at "), F.col("restart_time").cast("string")).alias("message"),
        F.lit(None).cast("int").alias("check_id"), F.lit(None).cast("int").alias("priority"),
        F.lit(None).cast("string").alias("findings_group"))
