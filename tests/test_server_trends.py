"""Unusual captures, interventions, quiet hours and the fleet's costliest queries, on small made-up rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from test_rule_results import BEFORE, NOW, ago, found, table

from fleetpulse.operators import trends, workload

DAY = dt.datetime(2026, 4, 20)


def waits_of(steps: list[int], server: str = "s", start: dt.datetime = NOW, minutes: int = 10) -> list[dict]:
    """Captures `minutes` apart, between which one wait grew by the given milliseconds; an ignorable wait grows, too."""
    rows, total = [], 1
    for i, step in enumerate([0, *steps]):
        total += step
        at = start + dt.timedelta(minutes=minutes * i)
        rows += [{"server_name": server, "check_date": at, "wait_type": w, "waiting_tasks_count": 1, "wait_time_ms": ms, "signal_wait_time_ms": 0}
                 for w, ms in (("WRITELOG", total), ("LAZYWRITER_SLEEP", 10**6 * (i + 1)))]
    return rows


def reads_of(steps: list[tuple[int, int]], start: dt.datetime = NOW, minutes: int = 10) -> list[dict]:
    """Captures of one file, between which its reads and their stalls grew by the given amounts."""
    rows, reads, stall = [], 0, 0
    for i, (more, stalled) in enumerate([(0, 0), *steps]):
        reads, stall = reads + more, stall + stalled
        rows.append({"check_date": start + dt.timedelta(minutes=minutes * i), "database_id": 5, "file_id": 1, "num_of_reads": reads, "io_stall_read_ms": stall,
                     "num_of_writes": 0, "io_stall_write_ms": 0, "bytes_read": 0, "bytes_written": 0, "size": 1})
    return rows


def ring(at: dt.datetime, record: int, idle: int, process: int, server: str = "s") -> dict:
    """A scheduler-monitor record written at the capture itself (see `snapshot`)."""
    return {"server_name": server, "check_date": at, "timestamp": 1000, "ring_buffer_type": "RING_BUFFER_SCHEDULER_MONITOR",
            "record": f'<Record id="{record}"><SchedulerMonitorEvent><SystemHealth><ProcessUtilization>{process}</ProcessUtilization>'
                      f"<SystemIdle>{idle}</SystemIdle></SystemHealth></SchedulerMonitorEvent></Record>"}


def snapshot(at: dt.datetime, server: str = "s", **more) -> dict:
    return {"server_name": server, "check_date": at, "cpu_ticks": 1_000_000, "ms_ticks": 1000, "start_time": DAY - dt.timedelta(days=9), **more}


def test_unusual_captures(spark):
    # 12 usual steps of 600 or 1200 ms in 600 s (0.001 and 0.002): median 0.0015, spread 0.0005. The limit is 0.004.
    usual = [600, 1200] * 6
    rows = waits_of([*usual, 2400, 4260]) + waits_of([*usual, 9000], "t") + waits_of([*usual[1:], 9000], "few")
    empty = [table(spark, name, []) for name in ("file_samples", "cpu_ring_records", "server_snapshots")]
    got = trends.unusual_captures(table(spark, "wait_samples", rows + rows[:3]), *empty).collect()
    seen = {(r.server_name, r.check_date): r for r in got}
    last = NOW + dt.timedelta(minutes=140)
    assert set(seen) == {("s", last), ("t", NOW + dt.timedelta(minutes=130))}
    # At the last capture of `s`, 13 are known: their median is 0.002 and their spread 0.001, so the limit is 0.007.
    assert (seen["s", last].usual, seen["s", last].spread) == (pytest.approx(0.002), pytest.approx(0.001))
    assert seen["t", NOW + dt.timedelta(minutes=130)].usual == pytest.approx(0.0015)
    assert seen["t", NOW + dt.timedelta(minutes=130)].spread == pytest.approx(0.0005)
    assert seen["t", NOW + dt.timedelta(minutes=130)].amount == pytest.approx(0.015)


def test_unusual_cpu_and_reads_look_back_one_day_and_meet_in_a_quarter_hour(spark):
    at = [NOW + dt.timedelta(hours=2 * i) for i in range(13)]  # the first one is exactly 24 hours before the last
    records = [ring(t, i, 90 if i < 12 else 20, 5, s) for s in ("a", "b") for i, t in enumerate(at)]
    records += [ring(t + dt.timedelta(seconds=1), i, 90 if i < 12 else 20, 5, "late") for i, t in enumerate(at) if i]  # 11 captures known
    snaps = [snapshot(r["check_date"], r["server_name"]) for r in records]
    files = reads_of([(10, 20)] * 12 + [(0, 0), (10, 21)], start=at[-1] - dt.timedelta(minutes=140))
    got = trends.unusual_captures(table(spark, "wait_samples", []), table(spark, "file_samples", files), table(spark, "cpu_ring_records", records),
                                  table(spark, "server_snapshots", snaps))
    assert found(got, *got.columns) == sorted([
        ("a", at[-1], "cpu", 80.0, 10.0, 0.0, 2), ("b", at[-1], "cpu", 80.0, 10.0, 0.0, 2), ("s", at[-1], "reads", 2.1, 2.0, 0.0, 1)], key=str)


def test_interventions_compare_the_hours_around_them(spark):
    # Captures every 30 minutes from 09:00 to 14:00: 1 s of waiting in each step up to 11:00, 3 s later; reads only up to 11:00.
    waits = waits_of([1800] * 4 + [5400] * 6, minutes=30)
    files = reads_of([(10, 50)] * 4 + [(0, 0)] * 6, minutes=30)
    eleven = NOW + dt.timedelta(hours=2)
    command = {"event_class": 116, "nt_user_name": "ann", "start_time": eleven}
    events = [{**command, "event_sequence": 1, "text_data": "DBCC FREEPROCCACHE"}, {**command, "event_sequence": 2, "text_data": "DBCC FREEPROCCACHE"},
              {**command, "event_sequence": 3, "text_data": "dbcc shrinkfile (1)", "start_time": eleven + dt.timedelta(minutes=1)},
              {**command, "event_sequence": 4, "text_data": "DBCC CHECKDB"},
              {**command, "event_sequence": 5, "text_data": "DBCC DROPCLEANBUFFERS", "start_time": ago(days=3)}]
    snaps = [snapshot(NOW), snapshot(eleven + dt.timedelta(hours=1), start_time=eleven)]
    configs = [{"check_date": t, "configuration_id": 1, "name": "max dop ", "value": v, "value_in_use": v}
               for t, v in ((NOW + dt.timedelta(hours=1), 0), (NOW + dt.timedelta(hours=4), 8))]
    got = trends.intervention_impact(*[table(spark, n, r) for n, r in (("server_snapshots", snaps), ("config_values", configs),
                                       ("trace_events", events + events[:1]), ("wait_samples", waits), ("file_samples", files))])
    rounded = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in found(got, *got.columns)]
    shrunk = eleven + dt.timedelta(minutes=1)
    assert sorted(rounded, key=str) == sorted([
        ("s", "restart", eleven, None, eleven, 0.001, 0.003, 3.0, 5.0, None),
        ("s", "plan clear", eleven, "ann", eleven, 0.001, 0.003, 3.0, 5.0, None),
        ("s", "shrink", shrunk, "ann", shrunk, 0.001, 0.003, 3.0, 5.0, None),
        ("s", "setting", NOW + dt.timedelta(hours=4), "max dop", NOW + dt.timedelta(hours=1), 0.001, 0.003, 3.0, 5.0, None),
        ("s", "buffer clear", ago(days=3), "ann", ago(days=3), None, None, None, None, None)], key=str)


def test_maintenance_windows(spark):
    load = {h: 50 for h in range(24)} | {23: 10, 0: 10, 1: 10, 2: 10, 12: 1}
    records = [ring(DAY + dt.timedelta(hours=h), h, 0, p) for h, p in load.items()]
    records += [ring(DAY + dt.timedelta(days=1, hours=12), 40, 0, 3), ring(DAY, 1, 0, 7, "part")]
    snaps = [snapshot(r["check_date"], r["server_name"]) for r in records]
    at = lambda h, m, day=0: DAY + dt.timedelta(days=day, hours=h, minutes=m)
    spans = [(at(22, 30), at(23, 30)), (at(22, 45), at(23, 0)), (at(23, 20), at(0, 10, 1)), (at(22, 0, 1), at(22, 1, 1)), (at(5, 0), at(4, 0)), (at(6, 0), at(6, 0))]
    backups = [{"backup_set_id": i, "backup_start_date": a, "backup_finish_date": b} for i, (a, b) in enumerate(spans)]
    got = {(r.server_name, r.hour_of_day): r for r in trends.maintenance_windows(
        table(spark, "cpu_ring_records", records), table(spark, "server_snapshots", snaps), table(spark, "backup_history", backups + backups[:2])).collect()}
    assert len(got) == 48
    assert (got["s", 23].window_load_pct, got["s", 23].window_rank) == (10.0, 1)
    assert (got["s", 22].window_rank, got["s", 0].window_rank) == (3, 2)  # both 20: the earlier hour comes first
    assert (got["s", 12].load_pct, got["s", 12].window_load_pct) == (2.0, 38.0)
    assert {h: got["s", h].backup_seconds for h in range(24) if got["s", h].backup_seconds} == {22: 1860.0, 23: 3600.0, 0: 600.0}
    assert [(got["part", h].load_pct, got["part", h].window_load_pct, got["part", h].window_rank) for h in (0, 1)] == [(7.0, None, 1), (None, None, 2)]


def plan(shape: bytes, cpu: int, server: str = "s", captured: dt.datetime = NOW, created: dt.datetime = NOW, **more) -> dict:
    text = "select " + shape.decode()
    return {"server_name": server, "check_date": captured, "creation_time": created, "query_hash": shape, "sql_handle": shape, "plan_handle": b"p",
            "statement_start_offset": 0, "statement_end_offset": -1, "plan_generation_num": 1, "total_worker_time": cpu, "execution_count": 1,
            "total_logical_reads": 2, "batch_text": text, **more}


def test_costliest_queries_of_the_fleet(spark):
    start = ago(hours=5)
    rows = [plan(b"a", 100, captured=start, created=start), plan(b"a", 700, created=start), plan(b"a", 200, "t", batch_text=None),
            plan(b"b", 75), plan(b"b", 75, plan_handle=b"q", statement_start_offset=14), plan(b"d", 25), plan(b"c", 25), plan(b"e", 0),
            plan(b"z", 1, "t", ago(hours=1), ago(hours=2), batch_text=None), plan(b"z", 1, "t", created=ago(hours=2), batch_text=None)]
    got = workload.fleet_query_pareto(table(spark, "query_stat_samples", rows + rows[:4]))
    # 1000 in all; before `c` come 950, which is 95% already.
    assert found(got, *got.columns) == sorted([
        (b"a", 1, 800, 80.0, 1, 2, 2, 2, "select a"), (b"b", 2, 150, 15.0, 2, 4, 2, 1, "b")], key=str)


def test_fleet_ranks_equal_one_sorted_list(spark):
    rng = random.Random(5)
    cpu = {b"%04d" % i: int(10 ** rng.uniform(0, 5)) // 3 * 3 for i in range(600)}
    rows = [plan(b"first", 0, captured=BEFORE), *[plan(h, c) for h, c in cpu.items()]]
    got = workload.fleet_query_pareto(table(spark, "query_stat_samples", rows), pct=99).collect()
    expected, before, total = [], 0, sum(cpu.values())
    for rank, (h, c) in enumerate(sorted(cpu.items(), key=lambda item: (-item[1], item[0])), 1):
        if before * 100 < total * 99:
            expected.append((h, rank, c))
        before += c
    assert sorted((bytes(r.query_hash), r.cost_rank, r.cpu_us) for r in got) == sorted(expected)
