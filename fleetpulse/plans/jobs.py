"""One job per report: each takes (spark, base_dir), reads the landed tables under base_dir with
their declared schemas and returns the report as a lazy DataFrame.

Jobs that write (histories, upserts, CSV reports, streams) put their tables in the shared folder
named by `spark.checkpoint.dir` (see `fleetpulse.session.shared_dir`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit as A
from ..operators import counters as C
from ..operators import cpu as CPU
from ..operators import databases as DB
from ..operators import quality as TQ
from ..operators import reporting as R
from ..operators import sampled as SM
from ..operators import servers as SV
from ..operators import sessions as SS
from ..operators import files as FL
from ..operators import trace as TR
from ..operators import trends as TD
from ..operators import waits as W
from ..operators import workload as Q
from ..operators.pairs import tasks_for
from ..sources import history as HI
from ..sources.reports import run_folder, write_report
from ..sources.schemas import TABLES
from ..sources.telemetry import Telemetry
from ..streaming import deltas as SD
from ..streaming import findings as SF
from ..streaming import triage as ST
from . import health as H
from . import triage as TG


def _t(spark: SparkSession, base_dir: str) -> Telemetry:
    return Telemetry(spark, base_dir)


# ------------------------------------------------------------------ waits
def categorize_waits(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.categorize_waits(_t(spark, base_dir).wait_samples)


def sample_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.sample_pairs(_t(spark, base_dir).wait_samples).drop("minutes")


def wait_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.wait_deltas(_t(spark, base_dir).wait_samples)


def fleet_wait_pareto(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.fleet_wait_pareto(_t(spark, base_dir).wait_samples)


def top_waits(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.top_waits(_t(spark, base_dir).wait_samples)


def wait_pareto(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.wait_pareto(_t(spark, base_dir).wait_samples)


def top_wait_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.top_wait_history(_t(spark, base_dir).wait_samples)


def wait_observation_period(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return W.wait_observation_period(t.wait_samples, t.server_snapshots)


def significant_waits(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return W.significant_waits(t.wait_samples, t.server_snapshots)


def wait_sample_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return W.wait_sample_report(t.wait_samples, t.server_snapshots)


def capture_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.capture_gaps(_t(spark, base_dir).wait_samples)


def fleet_bottleneck_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return W.fleet_bottleneck_ranking(t.wait_samples, t.server_snapshots)


def wait_category_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.wait_category_trend(_t(spark, base_dir).wait_samples)


def wait_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.wait_findings(_t(spark, base_dir).wait_samples)


def wait_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return W.wait_snapshot(t.wait_samples, t.active_requests)


# ------------------------------------------------------------------ counters
def select_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.select_counters(_t(spark, base_dir).counter_samples)


def counter_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.counter_deltas(_t(spark, base_dir).counter_samples).drop("secs")


def counter_actuals(spark: SparkSession, base_dir: str) -> DataFrame:
    samples = _t(spark, base_dir).counter_samples
    return C.counter_actuals(C.counter_deltas(samples), tasks_for(samples))


def counter_sample_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.counter_sample_report(_t(spark, base_dir).counter_samples)


def counter_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.counter_findings(_t(spark, base_dir).counter_samples)


def memory_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return C.memory_report(t.counter_samples, t.server_snapshots, t.config_values)


def log_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return C.log_usage(t.counter_samples, FL.vlf_counts(t.log_segments))


# ------------------------------------------------------------------ files
def file_space(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.file_space(_t(spark, base_dir).file_samples)


def database_space(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.database_space(_t(spark, base_dir).file_samples)


def database_growth_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.database_growth_trend(_t(spark, base_dir).file_samples)


def file_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.file_latency(_t(spark, base_dir).file_samples)


def file_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.file_deltas(_t(spark, base_dir).file_samples)


def file_stall_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.file_stall_ranking(_t(spark, base_dir).file_samples)


def file_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.file_latency_percentiles(_t(spark, base_dir).file_samples)


def vlf_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.vlf_counts(_t(spark, base_dir).log_segments)


def slow_file_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return FL.slow_file_findings(t.file_samples, W.wait_findings(t.wait_samples))


def storage_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.storage_health(_t(spark, base_dir).file_samples)


def tempdb_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.tempdb_layout(_t(spark, base_dir).file_samples)


# ------------------------------------------------------------------ query workload
def filter_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.filter_workload(_t(spark, base_dir).query_stat_samples)


def score_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.score_queries(_t(spark, base_dir).query_stat_samples)


def query_sample_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.query_sample_shares(_t(spark, base_dir).query_stat_samples)


def top_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.top_queries(_t(spark, base_dir).query_stat_samples)


def statement_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.statement_text(_t(spark, base_dir).query_stat_samples)


def query_cost_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.query_cost_report(_t(spark, base_dir).query_stat_samples)


def plan_variety(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.plan_variety(_t(spark, base_dir).query_stat_samples)


def distinct_query_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.distinct_query_shapes(_t(spark, base_dir).query_stat_samples)


def workload_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.workload_hourly(_t(spark, base_dir).query_stat_samples)


def query_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return Q.query_findings(t.query_stat_samples, t.database_states)


def plan_pattern_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return Q.plan_pattern_findings(t.query_stat_samples, t.database_states)


def plan_cache_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return Q.plan_cache_audit(t.query_stat_samples, t.config_values)


# ------------------------------------------------------------------ cpu
def cpu_utilization_records(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return CPU.cpu_records(t.cpu_ring_records, t.server_snapshots)


def cpu_hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return CPU.cpu_hourly_profile(t.cpu_ring_records, t.server_snapshots)


def cpu_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return CPU.cpu_findings(t.cpu_ring_records, t.server_snapshots, t.wait_samples)


# ------------------------------------------------------------------ sessions and servers
def connection_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return SS.connection_counts(t.active_requests, t.database_states)


def head_blocker_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    return SS.head_blocker_chains(_t(spark, base_dir).active_requests)


def session_problems(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return SS.session_problems(t.active_requests, t.server_snapshots, t.database_states)


def maintenance_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return SS.maintenance_activity(t.active_requests, t.file_samples, t.backup_history, t.database_states)


def memory_pressure(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return SM.memory_pressure(t.counter_samples, t.config_values, t.server_snapshots, t.active_requests,
                              t.query_stat_samples)


def server_vitals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return SM.server_vitals(t.counter_samples, t.wait_samples, t.server_snapshots, t.file_samples)


def server_restarts(spark: SparkSession, base_dir: str) -> DataFrame:
    return SV.server_restarts(_t(spark, base_dir).server_snapshots)


def config_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return SV.config_change_history(_t(spark, base_dir).config_values)


def backup_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return SV.backup_coverage(t.database_states, t.backup_history)


def backup_volume_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return SV.backup_volume_trend(_t(spark, base_dir).backup_history)


def failed_login_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return SV.failed_login_summary(_t(spark, base_dir).trace_events)


def fleet_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return SV.fleet_inventory(t.server_snapshots, t.config_values, t.file_samples, t.trace_events)


# ------------------------------------------------------------------ audit families
def backup_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return A.backup_freshness(t.database_states, t.backup_history, t.file_samples)


def backup_practices(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return A.backup_practices(t.backup_history, t.file_samples, t.config_values, t.database_states)


def security_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.security_audit(_t(spark, base_dir).database_states)


def database_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.database_settings(_t(spark, base_dir).database_states)


def server_config_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return A.server_config_drift(t.config_values, t.server_snapshots)


def database_config_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.database_config_drift(_t(spark, base_dir).database_states)


def file_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return A.file_layout(t.file_samples, t.log_segments, t.database_states, t.server_snapshots)


def memory_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return A.memory_audit(t.server_snapshots, t.config_values)


def topology_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.topology_audit(_t(spark, base_dir).server_snapshots)


def wait_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return A.wait_audit(t.wait_samples, t.server_snapshots)


def build_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return A.build_audit(t.server_snapshots, t.database_states)


def service_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.service_audit(_t(spark, base_dir).server_snapshots)


def trace_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.trace_findings(_t(spark, base_dir).trace_events)


def admin_command_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.admin_command_findings(_t(spark, base_dir).trace_events)


def job_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.job_audit(_t(spark, base_dir).trace_events)


def transaction_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return A.transaction_audit(t.counter_samples, t.server_snapshots, t.active_requests)


# ------------------------------------------------------------------ findings
def core_audit_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.core_audit_findings(_t(spark, base_dir))


def suppress_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return R.suppress_findings(H.core_audit_findings(t), R.skips_df(spark), t.server_snapshots)


def filter_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.filter_findings(H.core_audit_findings(_t(spark, base_dir)))


def summarize_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.summarize_findings(H.core_audit_findings(_t(spark, base_dir)))


def rank_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.rank_findings(H.core_audit_findings(_t(spark, base_dir)))


def count_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return R.count_findings(H.core_audit_findings(t), t.server_snapshots)


def format_delimited(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.format_delimited(H.core_audit_findings(_t(spark, base_dir)))


def format_markdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.format_markdown(H.core_audit_findings(_t(spark, base_dir)))


def recommend_query_metric(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    sampled = H.sampled_findings(t)
    return R.recommend_query_metric(sampled)


def findings_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return R.findings_as_of(H.core_audit_findings(t), H.latest_snapshot_probes(t))


def log_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return R.log_messages(t.server_snapshots, H.restart_messages(t))


def audit_health_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.audit_health_check(_t(spark, base_dir))


def sampled_triage(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.sampled_triage(_t(spark, base_dir))


# ------------------------------------------------------------------ reviews over time
def finding_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return DB.finding_lifecycle(t.database_states)


def recovery_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return DB.recovery_exposure(t.database_states, t.backup_history)


def plan_change_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return Q.plan_change_impact(t.query_stat_samples)


def plan_cache_age(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return Q.plan_cache_age(t.query_stat_samples, t.trace_events)


def restart_review(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return SV.restart_review(t.server_snapshots, t.trace_events, t.wait_samples)


def config_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return SV.config_outliers(t.config_values)


def error_signatures(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return TR.error_signatures(t.trace_events)


def trace_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return TR.trace_coverage(t.trace_events, t.config_values)


def capacity_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return FL.capacity_forecast(t.file_samples)


def blocking_culprits(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return SS.blocking_culprits(t.active_requests)


def startup_triage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return TG.startup_triage(t)


def expert_triage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return TG.expert_triage(t)


def instant_triage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return TG.instant_triage(t)


def wait_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return W.wait_attribution(t.wait_samples, t.active_requests)


def unusual_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return TD.unusual_captures(t.wait_samples, t.file_samples, t.cpu_ring_records, t.server_snapshots)


def intervention_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return TD.intervention_impact(t.server_snapshots, t.config_values, t.trace_events, t.wait_samples, t.file_samples)


def maintenance_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return TD.maintenance_windows(t.cpu_ring_records, t.server_snapshots, t.backup_history)


def fleet_query_pareto(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return Q.fleet_query_pareto(t.query_stat_samples)


def telemetry_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return TQ.telemetry_quality({name: t[name] for name in TABLES})


# ------------------------------------------------------------------ reports, histories and streams
def cpu_utilization_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The CPU report job: per-minute CPU split per server, one CSV file per server."""
    t = _t(spark, base_dir)
    records = CPU.cpu_records(t.cpu_ring_records, t.server_snapshots)
    root = HI.table_root(spark, "cpu_utilization_report", base_dir)
    write_report(records, run_folder(root), order_by=[F.desc("record_id")])
    return records


def wait_history_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return HI.wait_history_load(spark, _t(spark, base_dir).wait_samples,
                                HI.table_root(spark, "wait_history", base_dir))


def file_history_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return HI.file_history_load(spark, _t(spark, base_dir).file_samples,
                                HI.table_root(spark, "file_history", base_dir))


def counter_history_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return HI.counter_history_load(spark, _t(spark, base_dir).counter_samples,
                                   HI.table_root(spark, "counter_history", base_dir))


def history_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    history = HI.wait_history_load(spark, _t(spark, base_dir).wait_samples,
                                   HI.table_root(spark, "wait_history", base_dir))
    out = HI.history_retention(spark, HI.table_root(spark, "wait_history_retained", base_dir), history)
    return out.select("server_name", "check_date", "wait_type", "waiting_tasks_count", "wait_time_ms",
                      "signal_wait_time_ms")


def findings_history_append(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return HI.findings_history_append(spark, HI.table_root(spark, "findings_history", base_dir),
                                      H.core_audit_findings(t))


def database_state_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    return HI.database_state_upsert(spark, HI.table_root(spark, "database_state", base_dir),
                                    _t(spark, base_dir).database_states)


def trace_history_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    return HI.trace_history_merge(spark, HI.table_root(spark, "trace_history", base_dir),
                                  _t(spark, base_dir).trace_events)


def wait_capture_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return HI.wait_capture_ingest(spark, _t(spark, base_dir).wait_samples,
                                  HI.table_root(spark, "wait_clean", base_dir),
                                  HI.table_root(spark, "wait_quarantine", base_dir))


def stream_wait_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    return SD.run_delta_stream(spark, base_dir, "wait", HI.table_root(spark, "stream_wait_deltas", base_dir))


def stream_file_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    deltas = SD.run_delta_stream(spark, base_dir, "file", HI.table_root(spark, "stream_file_deltas", base_dir))
    return deltas.drop(*SD.KINDS["file"].carried)


def stream_counter_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    return SD.run_delta_stream(spark, base_dir, "counter", HI.table_root(spark, "stream_counter_deltas", base_dir))


def stream_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    roots = {kind: HI.table_root(spark, f"stream_{kind}_deltas", base_dir) for kind in ("wait", "growth", "file")}
    SD.run_delta_streams(spark, base_dir, roots)
    outputs = {kind: f"{root}/out" for kind, root in roots.items()}
    return SF.stream_findings(spark, outputs, HI.table_root(spark, "stream_findings", base_dir))


def stream_triage(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.stream_triage(spark, base_dir, HI.table_root(spark, "stream_triage", base_dir))
