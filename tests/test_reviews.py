"""Histories, forecasts and triage reports on small made-up rows at the edges of each rule, worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from test_rule_results import BEFORE, NOW, ago, found, table

from fleetpulse.operators import databases, files, quality, sessions, trace, waits, workload
from fleetpulse.plans import triage
from fleetpulse.sources.schemas import SCHEMAS
from fleetpulse.sources.telemetry import Telemetry

SOUND = {"database_id": 7, "name": "db", "state": 0, "is_auto_close_on": False, "is_auto_shrink_on": False, "page_verify_option": 2,
         "is_auto_create_stats_on": True, "is_auto_update_stats_on": True, "snapshot_isolation_state": 0,
         "is_read_committed_snapshot_on": False, "is_trustworthy_on": False, "is_parameterization_forced": False, "is_cdc_enabled": False,
         "target_recovery_time_in_seconds": 60, "delayed_durability": 0}


def telemetry(spark, **tables) -> Telemetry:
    """Landed tables with the given rows; the others are empty."""
    t = Telemetry(spark, tempfile.mkdtemp(prefix="fleetpulse-reviews-"))
    for name in SCHEMAS:
        t._cache[name] = table(spark, name, tables.get(name, []))
    return t


def test_findings_open_and_close(spark):
    at = [ago(hours=6 * i) for i in range(5, -1, -1)]
    rows = [{**SOUND, "check_date": t, "is_auto_close_on": i in (0, 1, 3), "name": f"db{i}"} for i, t in enumerate(at)]
    rows += [{**SOUND, "check_date": t, "database_id": 8, "state": 2} for t in at if t != at[2]]  # missing from one capture
    rows += [{**SOUND, "check_date": at[5], "database_id": 2, "name": "TempDB", "page_verify_option": 0, "is_trustworthy_on": True},
             {**SOUND, "check_date": at[5], "database_id": 9, "page_verify_option": 1, "is_trustworthy_on": None, "state": 1},
             {**SOUND, "check_date": ago(hours=3), "server_name": "other"}]
    got = databases.finding_lifecycle(table(spark, "database_states", rows + rows[:4]))
    assert found(got, "database_id", "check_id", "priority", "opened_at", "last_seen", "captures", "resolved_at", "database_name") == sorted([
        (7, 12, 10, at[0], at[1], 2, at[2], "db1"), (7, 12, 10, at[3], at[3], 1, at[4], "db3"),
        (8, 102, 20, at[0], at[1], 2, at[2], "db"), (8, 102, 20, at[3], at[5], 3, None, "db"),
        (9, 14, 50, at[5], at[5], 1, None, "db"), (9, 137, 210, at[5], at[5], 1, None, "db")], key=str)


def test_recovery_exposure(spark):
    states = [{**SOUND, "name": "Sales"}, {**SOUND, "database_id": 2, "name": "tempdb"}, {**SOUND, "database_id": 8, "name": "never"},
              {**SOUND, "database_id": 9, "name": "snap", "source_database_id": 7}, {**SOUND, "database_id": 10, "name": "logs"}]

    def backup(number, name, kind, finished, size, **more):
        return {"backup_set_id": number, "database_name": name, "type": kind, "backup_finish_date": finished, "compressed_backup_size": size,
                "is_copy_only": False, **more}

    backups = [backup(1, "SALES", "D", ago(hours=50), 900), backup(2, "sales", "D", ago(hours=30), 1000), backup(3, "sales", "D", ago(hours=30), 2000),
               backup(4, "sales", "L", ago(hours=40), 7), backup(5, "sales", "L", ago(hours=20), 10),
               backup(6, "sales", "L", ago(hours=10), 20, is_copy_only=True), backup(7, "sales", "L", ago(seconds=119), 40),
               backup(8, "sales", "L", NOW + dt.timedelta(seconds=1), 80), backup(9, "sales", "I", ago(hours=1), 5),
               backup(10, "logs", "L", ago(hours=2), 3)]
    backups += [backups[4], {**backups[4], "check_date": BEFORE, "compressed_backup_size": 11}]
    got = databases.recovery_exposure(table(spark, "database_states", states), table(spark, "backup_history", backups))
    assert found(got, "database_id", "backups", "at_risk_minutes", "worst_gap_minutes", "worst_gap_start", "restore_files", "restore_bytes") == sorted([
        (7, 7, 1, 600, ago(hours=50), 3, 2050), (8, 0, None, None, None, None, None), (10, 1, 120, 120, ago(hours=2), None, None)], key=str)


def test_plan_changes_compare_with_the_plan_before(spark):
    def plan(handle, created, executions, elapsed, captured=NOW, start=0, shape=b"q", **more):
        return {"query_hash": shape, "plan_handle": handle, "creation_time": created, "execution_count": executions, "total_elapsed_time": elapsed,
                "total_worker_time": 2 * elapsed, "total_logical_reads": executions, "sql_handle": b"s", "statement_start_offset": start,
                "statement_end_offset": -1, "plan_generation_num": 1, "check_date": captured, "database_id": None, **more}

    rows = [plan(b"a", ago(hours=9), 5, 50, BEFORE), plan(b"a", ago(hours=9), 10, 100), plan(b"a", ago(hours=9), 10, 300, start=8),
            plan(b"c", ago(hours=5), 0, 0), plan(b"b", ago(hours=4), 2, 0), plan(b"a", ago(hours=4), 1, 70), plan(b"z", ago(hours=9), 1, 1, database_id=5)]
    got = workload.plan_change_impact(table(spark, "query_stat_samples", rows + rows[:2]))
    assert found(got, "plan_handle", "previous_plan_handle", "executions", "mean_elapsed_us", "previous_mean_elapsed_us", "mean_cpu_us", "elapsed_ratio") == sorted([
        (b"a", b"a", 1, 70.0, 20.0, 140.0, 3.5), (b"b", b"a", 2, 0.0, 70.0, 0.0, 0.0)], key=str)


def test_plan_cache_age_and_its_last_clearing(spark):
    stats = [{"creation_time": ago(minutes=15)}, {"creation_time": NOW}, {"check_date": BEFORE, "creation_time": BEFORE - dt.timedelta(seconds=899)},
             {"server_name": "quiet", "creation_time": ago(days=1)}]
    clears = [(1, "DBCC FREEPROCCACHE", BEFORE, "ann"), (2, " dbcc freeproccache WITH NO_INFOMSGS", ago(minutes=1), ""), (3, "DBCC FREEPROCCACHE", ago(minutes=1), "bo"),
              (4, "DBCC FREEPROCCACHE (0x06)", NOW, "cy"), (5, "DBCC FREEPROCCACHE", NOW + dt.timedelta(seconds=1), "di")]
    events = [{"event_sequence": n, "event_class": 116, "text_data": c, "start_time": at, "nt_user_name": who, "login_name": "login"} for n, c, at, who in clears]
    got = workload.plan_cache_age(table(spark, "query_stat_samples", stats), table(spark, "trace_events", events + events[:1]))
    assert found(got, "server_name", "check_date", "age_minutes", "erased_recently", "last_clear_at", "last_clear_by") == sorted([
        ("s", NOW, 15, False, ago(minutes=1), "bo"), ("s", BEFORE, 14, True, BEFORE, "ann"), ("quiet", NOW, 1440, False, None, None)], key=str)


def test_error_signatures_join_messages_of_one_shape(spark):
    texts = [("a", 1, "Login 'x' failed\n 12  times ", 18, 30), ("b", 1, "Login 'yy zz' failed 7 times", 20, 3), ("b", 2, "It's down 5", None, 24),
             ("b", 3, None, 20, 1), ("a", 4, "Login 'x' failed 12 times", 17, 2)]
    rows = [{"server_name": s, "event_sequence": n, "event_class": 22, "text_data": m, "severity": v, "error": 9 if n != 4 else None, "start_time": ago(hours=h)}
            for s, n, m, v, h in texts]
    rows += [{**rows[0], "check_date": NOW - dt.timedelta(minutes=1)}, rows[1], {**rows[1], "event_sequence": 8, "event_class": 20}]
    got = trace.error_signatures(table(spark, "trace_events", rows))
    shape = "Login ? failed # times"
    assert found(got, *got.columns) == sorted([
        (9, shape, 2, 2, 20, ago(hours=30), ago(hours=3), False), (9, "It's down #", 1, 1, None, ago(hours=24), ago(hours=24), False),
        (None, shape, 1, 1, 17, ago(hours=2), ago(hours=2), True)], key=str)


def test_trace_coverage(spark):
    rows = [{"event_sequence": n, "event_class": 20, "start_time": at, "check_date": c} for n, at, c in [
        (5, dt.datetime(2026, 4, 20, 6, 59, 59), BEFORE), (5, dt.datetime(2026, 4, 20, 6, 59, 59), NOW), (9, NOW, NOW), (7, ago(hours=1), NOW)]]
    configs = [{"configuration_id": 1, "name": "Default Trace Enabled ", "value_in_use": 1}, {"configuration_id": 1, "name": "default trace enabled", "value_in_use": 0, "check_date": BEFORE}]
    got = trace.trace_coverage(table(spark, "trace_events", rows + [{**rows[0], "server_name": "t"}]), table(spark, "config_values", configs))
    start = dt.datetime(2026, 4, 20, 6, 59, 59)
    assert found(got, *got.columns) == [("s", 3, start, NOW, 3, 2, True), ("t", 1, start, BEFORE, 2, 0, None)]


def test_capacity_forecast(spark):
    def file(number, used, cap=-1, **more):
        return [{"database_id": 5, "file_id": number, "database_name": "db", "max_size": cap, "space_used": u and u * 128, "check_date": ago(days=len(used) - 1 - i)}
                for i, u in enumerate(used)]

    rows = file(1, [10, 20, 30], 60 * 128) + file(2, [30, 20], 268435456) + file(3, [7, 7], 7 * 128) + file(4, [7, 7], 8 * 128) + file(5, [None, 7])
    rows += file(6, [0, 10, 5], 100 * 128)
    got = files.capacity_forecast(table(spark, "file_samples", rows + rows[:1]), days=10)
    figures = {r["file_id"]: [r[c] for c in ("used_mb", "growth_mb_per_day", "projected_mb", "limit_mb", "days_to_limit")] for r in got.collect()}
    expected = {1: [30, 10, 130, 60, 3], 2: [20, -10, 0, None, None], 3: [7, 0, 7, 7, 0], 4: [7, 0, 7, 8, None], 6: [5, 2.5, 30, 100, 38]}
    assert figures.keys() == expected.keys()
    for number, values in expected.items():
        assert figures[number] == [v if v is None else pytest.approx(v, abs=1e-6) for v in values]


def test_blocking_culprits(spark):
    def session(number, blocker, **more):
        return {"session_id": number, "blocking_session_id": blocker, "status": "suspended", "login_name": f"u{number}", "wait_duration_ms": 10 * number, **more}

    head = session(9, None, status="sleeping", program_name="app", login_name="boss", wait_duration_ms=None)
    rows = [head, session(1, 9), session(2, 1), session(3, 4), session(4, 3), session(5, 77),
            {**head, "check_date": BEFORE, "status": "running"}, session(6, 9, check_date=BEFORE)]
    got = sessions.blocking_culprits(table(spark, "active_requests", rows + rows[:2]))
    assert found(got, *got.columns) == sorted([("s", "boss", "app", 2, 3, 2, 60, 1), ("s", None, None, 1, 1, 1, 50, 0)], key=str)


def test_startup_triage_counts_from_zero(spark):
    wait = lambda name, tasks, ms, at=NOW: {"wait_type": name, "waiting_tasks_count": tasks, "wait_time_ms": ms, "signal_wait_time_ms": 0, "check_date": at}
    file = lambda n, reads, stall, mb: {"database_id": 5, "file_id": n, "physical_name": f"f{n}", "num_of_reads": reads, "io_stall_read_ms": stall,
                                       "bytes_read": int(mb * 1048576), "num_of_writes": 0, "io_stall_write_ms": 0, "bytes_written": 0}
    counter = lambda instance, value: {"object_name": "SQLServer:Databases ", "counter_name": "Log Growths  ", "instance_name": instance, "cntr_value": value}
    t = telemetry(
        spark, server_snapshots=[{"start_time": ago(seconds=100)}, {"check_date": NOW + dt.timedelta(minutes=15), "start_time": ago(seconds=100)}],
        wait_samples=[wait("B", 2, 7_200_000), wait("A", 1, 7_200_000), wait("C", 0, 5), wait("LAZYWRITER_SLEEP", 5, 9_000_000), wait("B", 9, 9, BEFORE)] * 2,
        file_samples=[file(1, 10, 109, 1), file(2, 10, 109, 0.01), file(3, 0, 50, 2), file(4, 1, 11, 3), file(5, 1, 9, 3), file(6, 1, 8, 3)],
        counter_samples=[counter("_Total", 3), counter("_Total", 5), counter("unwatched", 4),
                         {**counter(None, 7), "object_name": "SQLServer:Buffer Manager", "counter_name": "Page life expectancy"},
                         {**counter(None, 0), "object_name": "SQLServer:Buffer Manager", "counter_name": "Lazy writes/sec"}])
    got = triage.startup_triage(t)
    rows = found(got.where("report != 'counters'"), "report", "item_rank", "subject", "operations", "amount", "mean_ms", "per_second")
    assert rows == sorted([("waits", 1, "A", 1, 2.0, 7_200_000.0, 0.02), ("waits", 2, "B", 2, 2.0, 3_600_000.0, 0.02),
                           ("reads", 1, "f4", 1, 3.0, 11.0, 0.03), ("reads", 2, "f1", 10, 1.0, 10.0, 0.01),
                           ("reads", 4, "f5", 1, 3.0, 9.0, 0.03), ("reads", 5, "f6", 1, 3.0, 8.0, 0.03)], key=str)
    labels = found(got.where("report = 'counters'"), "item_rank", "subject", "amount", "per_second", "operations")
    assert labels == [(1, "SQLServer:Buffer Manager|Page life expectancy", 7.0, 0.07, None),
                      (2, "SQLServer:Databases|Log Growths|_Total", 5.0, 0.05, None)]


def test_expert_triage_shares_of_the_whole_cache(spark):
    def statement(handle, at, elapsed):
        return {"sql_handle": handle, "plan_handle": b"\x0a", "statement_start_offset": 0, "statement_end_offset": -1, "plan_generation_num": 1, "check_date": at,
                "execution_count": 1, "total_elapsed_time": elapsed, "total_worker_time": 0, "total_logical_reads": 0}

    stats = [statement(b"\x01", BEFORE, 0), statement(b"\x01", NOW, 3_000_000), statement(b"\x02", NOW, 9_000_000)]  # the second one is new
    t = telemetry(spark, query_stat_samples=stats + stats[:1])
    got = found(triage.expert_triage(t), "report", "subject", "measure", "amount", "pct")
    label = "01:0A:0:-1".lower()
    assert got == sorted([("queries", label, "points", 1.0, None), ("queries", label, "delta_executions", 0.0, 0.0),
                          ("queries", label, "delta_elapsed_us", 3_000_000.0, 25.0), ("queries", label, "delta_reads", 0.0, None),
                          ("queries", label, "delta_cpu_us", 0.0, None)], key=str)


def test_expert_triage_holds_every_figure_of_its_reports(spark, data_root):
    t = Telemetry(spark, os.path.join(data_root, "sf0.001"))
    report = waits.wait_sample_report(t.wait_samples, t.server_snapshots)
    got = triage.expert_triage(t).where("report = 'waits' and measure = 'waits'")
    assert found(got, "check_date", "subject", "amount") == found(report.selectExpr("check_date", "wait_type", "cast(waits as double) w"), "check_date", "wait_type", "w")


def test_instant_triage_needs_one_capture_only(spark):
    batch = {"object_name": "SQLServer:SQL Statistics", "counter_name": "Batch Requests/sec   ", "cntr_value": 1050}
    file = lambda d, n, size: {"database_id": d, "file_id": n, "size": size}
    tables = dict(
        server_snapshots=[{"start_time": ago(seconds=100), "cpu_ticks": 1000, "ms_ticks": 10}, {"server_name": "new", "start_time": NOW, "cpu_ticks": 1000, "ms_ticks": 10}],
        counter_samples=[batch, {**batch, "cntr_value": 900}, {**batch, "server_name": "new"}],
        file_samples=[file(5, 1, 131072), file(5, 2, 131071), file(4, 1, 9_999_999), file(6, 1, 1), file(6, 1, 1)],
        active_requests=[{"session_id": 1, "grant_request_time": NOW}, {"session_id": 1, "grant_request_time": NOW}, {"session_id": 2, "grant_request_time": NOW, "grant_queue_id": 1},
                         {"session_id": 3}])
    got = triage.instant_triage(telemetry(spark, **tables))
    assert found(got, "server_name", "check_id", "priority", "details_int") == [("s", 19, 250, 10), ("s", 21, 251, 2), ("s", 22, 251, 2), ("s", 40, 251, 1)]
    tables["server_snapshots"].append({"check_date": BEFORE, "start_time": ago(days=1), "cpu_ticks": 1000, "ms_ticks": 10})
    assert found(triage.instant_triage(telemetry(spark, **tables)).where(f"check_date = '{NOW}'"), "check_id") == [(19,), (21,), (22,), (40,)]


def test_waiting_time_is_shared_among_those_seen_waiting(spark):
    wait = lambda name, ms, at: {"wait_type": name, "waiting_tasks_count": 1 + ms, "wait_time_ms": ms, "signal_wait_time_ms": 0, "check_date": at}
    samples = [wait("A", 1, BEFORE), wait("A", 301, NOW), wait("B", 1, BEFORE), wait("B", 101, NOW), wait("C", 5, BEFORE), wait("C", 5, NOW),
               wait("LAZYWRITER_SLEEP", 1, BEFORE), wait("LAZYWRITER_SLEEP", 999, NOW)]
    request = lambda number, login, name, **more: {"session_id": number, "login_name": login, "wait_type": name, "database_id": 5, **more}
    requests = [request(1, "ann", "A"), request(1, "ann", "A"), request(2, "ann", "A", check_date=ago(hours=8)), request(3, None, "A"),
                request(4, "bo", "b"), request(5, "bo", None), request(6, "bo", "A", check_date=ago(days=1))]
    got = waits.wait_attribution(table(spark, "wait_samples", samples), table(spark, "active_requests", requests))
    assert found(got, "wait_type", "login_name", "database_id", "sightings", "wait_ms", "pct") == sorted([
        ("A", "ann", 5, 2, 200.0, 50.0), ("A", None, 5, 1, 100.0, 25.0), ("B", None, None, 0, 100.0, 25.0)], key=str)


def test_telemetry_quality_shows_copies_gaps_and_silence(spark):
    yesterday = ago(days=1)
    file = {"database_id": 5, "file_id": 1, "landed_at": NOW}
    tables = {"server_snapshots": [{}, {"check_date": BEFORE}, {"check_date": yesterday}],
              "file_samples": [file, {**file, "landed_at": NOW + dt.timedelta(hours=2, seconds=1)}, {**file, "file_id": None, "size": 1}, {**file, "file_id": 1, "database_id": None}],
              "log_segments": [{"server_name": "t"}]}
    got = quality.telemetry_quality({name: table(spark, name, rows) for name, rows in tables.items()})
    rows = {(r["table_name"], r["server_name"], r["day"].day): tuple(r)[3:] for r in got.collect()}
    assert rows == {
        ("server_snapshots", "s", 20): (2, 0, 2, None, 1425, False), ("server_snapshots", "s", 19): (1, 0, 1, None, None, False),
        ("file_samples", "s", 20): (4, 1, 1, 1, None, False), ("file_samples", "s", 19): (0, 0, 0, 0, None, True),
        ("log_segments", "s", 20): (0, 0, 0, None, None, True), ("log_segments", "s", 19): (0, 0, 0, None, None, True),
        ("server_snapshots", "t", 20): (0, 0, 0, None, None, False), ("file_samples", "t", 20): (0, 0, 0, 0, None, False),
        ("log_segments", "t", 20): (1, 0, 1, None, None, False)}
