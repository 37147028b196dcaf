"""Each job against reference SQL that states the same result another way, on the landed tables."""

from __future__ import annotations

import pytest
from conftest import compare_with_sql, duck, sf_dir

from fleetpulse.operators import reference_sql as R
from fleetpulse.operators import waits
from fleetpulse.plans import jobs

CASES = [
    ("fleet_wait_pareto", jobs.fleet_wait_pareto, waits.FLEET_WAIT_PARETO_SQL, 0.011),
    ("top_waits", jobs.top_waits, R.TOP_WAITS_SQL, 0.051),
    ("wait_pareto", jobs.wait_pareto, R.WAIT_PARETO_SQL, 0.011),
    ("capture_gaps", jobs.capture_gaps, R.CAPTURE_GAPS_SQL, 0),
    ("sample_pairs", jobs.sample_pairs, R.SAMPLE_PAIRS_SQL, 0),
    ("wait_observation_period", jobs.wait_observation_period, R.WAIT_OBSERVATION_PERIOD_SQL, 0),
    ("file_space", jobs.file_space, R.FILE_SPACE_SQL, 0),
    ("database_space", jobs.database_space, R.DATABASE_SPACE_SQL, 0),
    ("vlf_counts", jobs.vlf_counts, R.VLF_COUNTS_SQL, 0),
    ("file_deltas", jobs.file_deltas, R.FILE_DELTAS_SQL, 1e-9),
    ("counter_deltas", jobs.counter_deltas, R.COUNTER_DELTAS_SQL, 1e-9),
    ("server_restarts", jobs.server_restarts, R.SERVER_RESTARTS_SQL, 0),
    ("backup_coverage", jobs.backup_coverage, R.BACKUP_COVERAGE_SQL, 0),
    ("failed_login_summary", jobs.failed_login_summary, R.FAILED_LOGIN_SUMMARY_SQL, 0),
    ("connection_counts", jobs.connection_counts, R.CONNECTION_COUNTS_SQL, 0),
    ("trace_findings", jobs.trace_findings, R.TRACE_FINDINGS_SQL, 0),
    ("tempdb_layout", jobs.tempdb_layout, R.TEMPDB_LAYOUT_SQL, 0),
    ("memory_audit", jobs.memory_audit, R.MEMORY_AUDIT_SQL, 0),
    ("config_change_history", jobs.config_change_history, R.CONFIG_CHANGE_HISTORY_SQL, 0),
    ("workload_hourly", jobs.workload_hourly, R.WORKLOAD_HOURLY_SQL, 0),
    ("plan_variety", jobs.plan_variety, R.PLAN_VARIETY_SQL, 0),
    ("database_config_drift", jobs.database_config_drift, R.DATABASE_CONFIG_DRIFT_SQL, 0),
    ("fleet_query_pareto", jobs.fleet_query_pareto, R.FLEET_QUERY_PARETO_SQL, 1e-9),
]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,tol", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, sf, name, job, sql, tol):
    base = sf_dir(data_root, sf)
    compare_with_sql(job(spark, base), duck(base), sql, tol=tol)
