"""Histories and current-state tables: exact round trips, reruns that add nothing, and batch splits
that give the same table. Each test writes into a fresh folder of its own."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from conftest import assert_same_rows, sf_dir
from pyspark.sql import functions as F

from fleetpulse.sources import history as HI
from fleetpulse.sources.telemetry import Telemetry


def _fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="fleetpulse-history-"), name)


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def test_wait_history_load_rerun_adds_nothing(spark, data_root):
    waits = Telemetry(spark, sf_dir(data_root, "odd")).wait_samples
    target = _fresh("waits")
    first = HI.wait_history_load(spark, waits, target)
    n1 = first.count()
    second = HI.wait_history_load(spark, waits, target)
    cols = ["server_name", "check_date", "wait_type", "wait_time_ms"]
    expected = {tuple(r) for r in waits.where("wait_time_ms > 0 AND waiting_tasks_count > 0").select(*cols).collect()}
    assert n1 == second.count() == len(expected)
    assert set(_rows(second, cols)) == expected
    days = {r.check_day for r in spark.read.parquet(target).select("check_day").distinct().collect()}
    kept = waits.where("wait_time_ms > 0 AND waiting_tasks_count > 0")
    assert days == {r.d for r in kept.select(F.to_date("check_date").alias("d")).distinct().collect()}


def test_counter_history_keeps_null_instances_apart(spark):
    t = dt.datetime(2026, 1, 1, 0, 0)
    rows = [("s", t, "SQLServer:Locks   ", "Lock Waits/sec  ", "   ", 5, 272696576),
            ("s", t, "SQLServer:Locks", "Lock Waits/sec", "_Total", 7, 272696576),
            ("s", t, "SQLServer:Locks", "Lock Waits/sec", "_Total", 7, 272696576)]
    df = spark.createDataFrame(rows, "server_name string, check_date timestamp, object_name string, counter_name string, "
                                     "instance_name string, cntr_value bigint, cntr_type int")
    target = _fresh("counters")
    HI.counter_history_load(spark, df, target)
    out = HI.counter_history_load(spark, df, target)
    got = sorted(_rows(out, ["object_name", "counter_name", "instance_name", "cntr_value"]), key=str)
    assert got == sorted([("SQLServer:Locks", "Lock Waits/sec", None, 5),
                          ("SQLServer:Locks", "Lock Waits/sec", "_Total", 7)], key=str)


def test_retention_cutoff_and_idempotence(spark):
    day = dt.datetime(2026, 1, 10, 12, 0)
    rows = [("a", day - dt.timedelta(days=d), "W", 1, 10, 0, (day - dt.timedelta(days=d)).date()) for d in range(12)]
    rows += [("b", day - dt.timedelta(days=11), "W", 1, 10, 0, (day - dt.timedelta(days=11)).date())]
    hist = spark.createDataFrame(rows, "server_name string, check_date timestamp, wait_type string, "
                                       "waiting_tasks_count bigint, wait_time_ms bigint, signal_wait_time_ms bigint, "
                                       "check_day date")
    root = _fresh("retained")
    once = HI.history_retention(spark, root, hist, as_of=day, days=7, servers=["a"])
    cutoff = dt.datetime(2026, 1, 3)
    expected = [r for r in rows if not (r[0] == "a" and r[1] < cutoff)]
    cols = ["server_name", "check_date", "wait_type"]
    assert sorted(_rows(once, cols)) == sorted((r[0], r[1], r[2]) for r in expected)
    twice = HI.history_retention(spark, root, None, as_of=day, days=7, servers=["a"])
    assert sorted(_rows(twice, cols)) == sorted(_rows(once, cols))


def test_state_upsert_any_batch_split(spark, data_root):
    states = Telemetry(spark, sf_dir(data_root, "odd")).database_states
    caps = sorted(r.check_date for r in states.select("check_date").distinct().collect())
    mid = caps[len(caps) // 2]
    whole = HI.database_state_upsert(spark, _fresh("state_whole"), states)
    split_root = _fresh("state_split")
    HI.database_state_upsert(spark, split_root, states.where(F.col("check_date") > mid))
    split = HI.database_state_upsert(spark, split_root, states.where(F.col("check_date") <= mid))
    cols = whole.columns
    assert_same_rows(_rows(split, cols), _rows(whole, cols))
    newest = {(r.server_name, r.database_id): r.m for r in
              states.groupBy("server_name", "database_id").agg(F.max("check_date").alias("m")).collect()}
    first = {(r.server_name, r.database_id): r.m for r in
             states.groupBy("server_name", "database_id").agg(F.min("check_date").alias("m")).collect()}
    got = whole.collect()
    assert len(got) == len(newest)
    for r in got:
        assert r.check_date == newest[(r.server_name, r.database_id)]
        assert r.first_seen == first[(r.server_name, r.database_id)]


def test_trace_merge_keeps_each_event_once(spark, data_root):
    trace = Telemetry(spark, sf_dir(data_root, "odd")).trace_events
    root = _fresh("trace")
    HI.trace_history_merge(spark, root, trace)
    out = HI.trace_history_merge(spark, root, trace)
    keys = {(r.server_name, r.event_sequence) for r in trace.select("server_name", "event_sequence").collect()}
    got = _rows(out, ["server_name", "event_sequence"])
    assert len(got) == len(set(got)) == len(keys)
    earliest = {(r.server_name, r.event_sequence): r.m for r in
                trace.groupBy("server_name", "event_sequence").agg(F.min("check_date").alias("m")).collect()}
    for r in out.select("server_name", "event_sequence", "first_extracted").collect():
        assert r.first_extracted == earliest[(r.server_name, r.event_sequence)]


def test_findings_history_replaces_per_capture(spark):
    t0 = dt.datetime(2026, 2, 1, 8, 0)
    schema = ("server_name string, check_date timestamp, check_id int, priority int, findings_group string, "
              "finding string, database_name string, subject string, details string, details_int bigint, suite string")
    run1 = spark.createDataFrame([("a", t0, 1, 1, "g", "x", None, None, None, None, "audit"),
                                  ("a", t0, 1, 1, "g", "x", None, None, None, None, "audit"),
                                  ("b", t0, 2, 5, "g", "y", "db", None, "d", 3, "audit")], schema)
    run2 = spark.createDataFrame([("a", t0, 9, 1, "g", "z", None, None, None, None, "audit")], schema)
    root = _fresh("findings")
    HI.findings_history_append(spark, root, run1)
    again = HI.findings_history_append(spark, root, run1)
    assert again.count() == 2
    after = HI.findings_history_append(spark, root, run2)
    got = sorted(_rows(after, ["server_name", "check_id"]))
    assert got == [("a", 9), ("b", 2)]


def test_ingest_quarantines_broken_rows(spark):
    t = dt.datetime(2026, 1, 1)
    # made-up wait rows, one per validation rule plus a clean one
    rows = [("s", t, "W1", 1, 10, 2), ("s", t, "W2", None, 10, 2), ("s", t, "W3", 1, -1, 0), ("s", t, "W4", 1, 5, 9)]
    df = spark.createDataFrame(rows, "server_name string, check_date timestamp, wait_type string, "
                                     "waiting_tasks_count bigint, wait_time_ms bigint, signal_wait_time_ms bigint")
    got = {r.wait_type: (r.status, r.reason) for r in HI.classify_waits(df).collect()}
    assert got == {"W1": ("ok", None), "W2": ("quarantined", "null_value"), "W3": ("quarantined", "negative"),
                   "W4": ("quarantined", "signal_exceeds_wait")}


def test_findings_history_rewrites_only_touched_days(spark):
    d1, d2 = dt.datetime(2026, 2, 1, 8, 0), dt.datetime(2026, 2, 2, 8, 0)
    schema = ("server_name string, check_date timestamp, check_id int, priority int, findings_group string, "
              "finding string, database_name string, subject string, details string, details_int bigint, suite string")
    root = _fresh("findings_days")
    HI.findings_history_append(spark, root, spark.createDataFrame(
        [("a", d1, 1, 1, "g", "x", None, None, None, None, "audit"),
         ("a", d2, 2, 1, "g", "y", None, None, None, None, "audit")], schema))
    after = HI.findings_history_append(spark, root, spark.createDataFrame(
        [("a", d2, 3, 1, "g", "z", None, None, None, None, "audit"),
         ("a", d2, 4, 1, "g", "w", None, None, None, None, "sampled")], schema))
    assert sorted(_rows(after, ["check_date", "check_id", "suite"])) == [
        (d1, 1, "audit"), (d2, 3, "audit"), (d2, 4, "sampled")]
    # The second run touched one day, so its version holds that day only.
    assert sorted(n for n in os.listdir(os.path.join(root, "v=1")) if not n.startswith(".")) == \
        ["_SUCCESS", "check_day=2026-02-02"]
    by_check = HI.findings_history_append(spark, root, spark.createDataFrame(
        [("a", d2, 5, 1, "g", "v", None, None, None, None, "sampled")], schema),
        ("server_name", "check_date", "suite", "check_id"))
    assert sorted(_rows(by_check, ["check_id"])) == [(1,), (3,), (4,), (5,)]
