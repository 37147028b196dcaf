"""Findings and rankings on small made-up rows at the edges of each rule, so a changed limit or tie-break fails."""

from __future__ import annotations

import datetime as dt

from fleetpulse.operators import audit, counters, files, sessions, sampled, waits, workload
from fleetpulse.sources.schemas import SCHEMAS

NOW = dt.datetime(2026, 4, 20, 9, 0)
BEFORE = NOW - dt.timedelta(minutes=15)


def table(spark, name: str, rows: list[dict]):
    """Rows of a landed table; columns that a row doesn't name are null, server and capture have defaults."""
    fields = SCHEMAS[name].fieldNames()
    whole = [{"server_name": "s", "check_date": NOW, **row} for row in rows]
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in whole], SCHEMAS[name])


def found(df, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def ago(**span) -> dt.datetime:
    return NOW - dt.timedelta(**span)


def test_backup_freshness(spark):
    live = {"state": 0, "is_in_standby": False, "recovery_model": 3, "is_read_only": False, "create_date": ago(days=300)}
    states = [
        {**live, "database_id": 2, "name": "tempdb"},
        {**live, "database_id": 5, "name": "Fresh"},
        {**live, "database_id": 6, "name": "stale", "recovery_model": 1},
        {**live, "database_id": 7, "name": "never", "recovery_model": 2},
        {**live, "database_id": 8, "name": "offline", "state": 6},
        {**live, "database_id": 9, "name": "snapshot", "source_database_id": 5},
        {**live, "database_id": 10, "name": "restoring", "state": 1},
        {**live, "database_id": 11, "name": "unchecked", "last_good_check_date": dt.datetime(1900, 1, 1)},
        {**live, "database_id": 12, "name": "checked", "last_good_check_date": ago(days=13)},
        {**live, "database_id": 13, "name": "young", "last_good_check_date": dt.datetime(1900, 1, 1), "create_date": ago(days=13)},
    ]
    full = [("FRESH", ago(days=6, hours=23)), ("stale", ago(days=7, hours=1)), ("unchecked", NOW), ("checked", NOW), ("young", NOW)]
    backups = [{"backup_set_id": i, "database_name": n, "type": "D", "backup_finish_date": at} for i, (n, at) in enumerate(full)]
    backups += [{"backup_set_id": 90, "database_name": "stale", "type": "L", "backup_finish_date": ago(days=6)}]
    logs = [{"database_id": 7, "file_id": 2, "type": 1, "size": 300}, {"database_id": 7, "file_id": 1, "type": 0, "size": 9000}]
    got = audit.backup_freshness(table(spark, "database_states", states), table(spark, "backup_history", backups),
                                 table(spark, "file_samples", logs))
    assert found(got, "check_id", "priority", "database_name", "details_int") == sorted([
        (1, 1, "stale", 7), (1, 1, "never", None), (2, 1, "never", 2), (111, 50, "restoring", None),
        (68, 1, "unchecked", None)], key=str)


def test_administrative_commands(spark):
    commands = [("dbcc dropcleanbuffers", "ann"), ("DBCC DROPCLEANBUFFERS WITH NO_INFOMSGS", "ann"), ("DBCC FREEPROCCACHE", ""),
                ("DBCC SQLPERF (\"sys.dm_os_wait_stats\", CLEAR)", "bo"), ("DBCC SHRINKFILE (1)", "bo"), ("DBCC WRITEPAGE(1)", "bo")]
    rows = [{"event_sequence": i, "event_class": 116, "text_data": c, "nt_user_name": u, "login_name": "login", "start_time": NOW}
            for i, (c, u) in enumerate(commands)]
    rows += [rows[0], {**rows[0], "check_date": BEFORE}, {**rows[0], "event_sequence": 99, "event_class": 22}]
    got = audit.admin_command_findings(table(spark, "trace_events", rows)).where("check_id != 203")
    assert found(got, "check_id", "priority", "subject", "details_int") == sorted([
        (207, 10, "ann", 2), (208, 10, "login", 1), (205, 50, "bo", 1), (210, 10, "bo", 1), (209, 50, "bo", 1)], key=str)


def test_session_problems(spark):
    idle = {"status": "sleeping", "open_transaction_count": 1, "holds_workspace_lock": True, "lock_count": 2,
            "last_request_end_time": NOW - dt.timedelta(seconds=11)}
    rows = [
        {"session_id": 1, "check_date": BEFORE, "status": "rollback"},
        {"session_id": 2, "wait_type": "LCK_M_X", "wait_duration_ms": 30001, "blocking_session_id": 77},
        {"session_id": 3, "wait_type": "LCK_M_X", "wait_duration_ms": 30000, "blocking_session_id": 78},
        {"session_id": 4, "wait_type": "LCK_M_X", "wait_duration_ms": 90000},
        {"session_id": 5, **idle},
        {"session_id": 6, **idle, "last_request_end_time": NOW - dt.timedelta(seconds=10)},
        {"session_id": 7, **idle, "lock_count": 1},
        {"session_id": 8, "status": "rollback"},
        {"session_id": 9, "transaction_name": "implicit_transaction"},
    ]
    got = sessions.session_problems(table(spark, "active_requests", rows), table(spark, "server_snapshots", [{"engine_edition": 3}]),
                                    table(spark, "database_states", []))
    assert found(got, "check_date", "check_id", "priority", "subject") == sorted([
        (NOW, 5, 1, "77"), (NOW, 8, 50, "5"), (NOW, 9, 1, "8"), (NOW, 37, 50, "9")], key=str)


def test_significant_waits(spark):
    """One hour up, two schedulers: a wait counts from 720,001 ms on."""
    landed = [("B_WAIT", 10, 720_001, 0), ("A_WAIT", 10, 720_001, 72_000), ("SMALL", 10, 720_000, 0), ("NO_TASKS", 0, 10**7, 0),
              ("LAZYWRITER_SLEEP", 9, 3_600_000, 0)]
    got = waits.significant_waits(
        table(spark, "wait_samples", [{"wait_type": w, "waiting_tasks_count": n, "wait_time_ms": ms, "signal_wait_time_ms": s}
                                      for w, n, ms, s in landed]),
        table(spark, "server_snapshots", [{"start_time": ago(hours=1), "scheduler_count": 2}]))
    rows = [(r["wait_rank"], r["wait_type"], *map(float, tuple(r)[4:7]), float(r["avg_ms"])) for r in got.orderBy("wait_rank").collect()]
    assert rows == [(1, "A_WAIT", 0.2, 12.0, 5.0, 72000.1), (2, "B_WAIT", 0.2, 12.0, 5.0, 72000.1)]


def test_counter_actuals(spark):
    kinds = [("Average Wait Time (ms)", 1073874176, 100, 170), ("Average Wait Time Base", 1073939712, 10, 30), ("Hit Ratio", 537003264, 0, 2),
             ("Hit Ratio Base", 1073939712, 0, 3), ("Batches/sec", 272696576, 0, 1799), ("Idle/sec", 272696576, 5, 5), ("Raw", 65792, 4, 4)]
    rows = [{"check_date": at, "object_name": "o", "counter_name": c.ljust(40), "instance_name": "", "cntr_type": kind, "cntr_value": v, "landed_at": at}
            for c, kind, first, last in kinds for at, v in ((BEFORE, first), (NOW, last))]
    got = counters.counter_actuals(counters.counter_deltas(table(spark, "counter_samples", rows)))
    assert {r["counter_name"]: float(r["actual_value"]) for r in got.collect()} == {
        "Average Wait Time (ms)": 3.0, "Hit Ratio": 0.667, "Batches/sec": 1.0, "Raw": 4.0}


def statement(handle: int, at: dt.datetime, executions=0, cpu=0, reads=0, elapsed=0) -> dict:
    return {"check_date": at, "sql_handle": bytes([handle]), "plan_handle": b"p", "statement_start_offset": 0, "statement_end_offset": -1,
            "plan_generation_num": 1, "execution_count": executions, "total_worker_time": cpu, "total_logical_reads": reads,
            "total_elapsed_time": elapsed}


def test_scored_statements(spark):
    later = [(1, 5, 1_000_001, 1001, 1_000_001), (2, 9, 1_000_000, 1000, 1_000_000), (3, 0, 0, 1001, 0), (4, 1, 0, 0, 2_000_000), (5, 1, 0, 0, 2_000_000)]
    rows = [statement(h, BEFORE) for h, *_ in later] + [statement(h, NOW, *v) for h, *v in later] + [statement(6, NOW, 99, 10**9, 10**9, 10**9)]
    landed = table(spark, "query_stat_samples", rows + rows[-1:])
    assert {r["sql_handle"][0]: r["points"] for r in workload.score_queries(landed).collect()} == {1: 4, 3: 1, 4: 2, 5: 2}
    assert {r["sql_handle"][0]: r["points"] for r in workload.score_queries(landed, n=1).collect()} == {1: 3, 4: 1}


def test_top_statements(spark):
    rows = [statement(1, NOW, executions=5, cpu=1), statement(2, NOW, executions=5, cpu=9, reads=1), statement(3, NOW, elapsed=7)]
    got = workload.top_queries(table(spark, "query_stat_samples", rows + rows[:1]), n=1)
    assert {r["sql_handle"][0]: r["in_top"] for r in got.collect()} == {1: ["executions"], 2: ["cpu", "reads"], 3: ["duration"]}


def test_slow_files_need_the_matching_wait(spark):
    def file(number: int, kind: int, reads: int, stall: int) -> list[dict]:
        base = {"database_id": 5, "file_id": number, "type": kind, "database_name": "d", "physical_name": f"f{number}", "size": 1, "bytes_read": 0,
                "bytes_written": 0}
        counted = ("num_of_reads", "num_of_writes", "io_stall_read_ms", "io_stall_write_ms")
        return [{**base, "check_date": BEFORE, **dict.fromkeys(counted, 0)},
                {**base, "num_of_reads": reads, "num_of_writes": reads, "io_stall_read_ms": stall, "io_stall_write_ms": stall}]

    landed = table(spark, "file_samples", file(1, 0, 11, 1100) + file(2, 0, 11, 1099) + file(3, 0, 1, 1000) + file(4, 1, 1, 5000))
    wait = lambda name: table(spark, "wait_samples", [
        {"check_date": at, "wait_type": name, "waiting_tasks_count": n, "wait_time_ms": ms, "signal_wait_time_ms": 0} for at, n, ms in
        ((BEFORE, 1, 1), (NOW, 2, 450_002))])
    slow = lambda name: found(files.slow_file_findings(landed, waits.wait_findings(wait(name))), "check_id", "subject", "details_int")
    assert slow("PAGEIOLATCH_SH") == [(11, "f1", 100)]
    assert slow("WRITELOG") == [(12, "f4", 5000)]
    assert slow("CXPACKET") == []


def test_server_vitals(spark):
    counted = [{"check_date": at, "object_name": "SQLServer:SQL Statistics", "counter_name": f"{c}/sec ", "instance_name": None, "cntr_value": v,
                "cntr_type": 272696576} for c in ("Batch Requests", "SQL Compilations") for at, v in ((BEFORE, 0), (NOW, 9000))]
    waited = [{"check_date": at, "wait_type": "CXPACKET", "waiting_tasks_count": 1, "wait_time_ms": ms, "signal_wait_time_ms": 0}
              for at, ms in ((BEFORE, 1), (NOW, 5_400_001))]
    sizes = [{"database_id": d, "file_id": 1, "size": 131072} for d in (4, 5, 6)]
    args = (table(spark, "counter_samples", counted), table(spark, "wait_samples", waited),
            table(spark, "server_snapshots", [{"scheduler_count": 2}]), table(spark, "file_samples", sizes))
    assert found(sampled.server_vitals(*args), "check_id", "priority", "details_int") == [(19, 250, 10), (20, 250, 3), (21, 251, 2), (22, 251, 2)]
    assert (25, 10) in found(sampled.server_vitals(*args, expert=True), "check_id", "details_int")
