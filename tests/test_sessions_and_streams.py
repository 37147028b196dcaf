"""Blocking chains against a plain-Python walk, and streamed deltas against the batch deltas over
the same on-time rows, including a rerun that must add nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from dataclasses import replace

import pandas as pd
import pyarrow as pa
import pytest
from conftest import assert_same_rows, sf_dir
from pyspark.sql import functions as F

from fleetpulse.operators import counters as C
from fleetpulse.operators import files as FL
from fleetpulse.operators import waits as W
from fleetpulse.operators.sessions import head_blocker_chains
from fleetpulse.sources.telemetry import Telemetry
from fleetpulse.streaming import deltas as SD

T0 = dt.datetime(2026, 4, 1, 9, 0)
T1 = T0 + dt.timedelta(minutes=1)

EDGES = [
    # server, capture, session, blocker
    ("a", T0, 10, 20), ("a", T0, 20, 30), ("a", T0, 30, 0),      # chain 10 -> 20 -> 30 (30 unblocked)
    ("a", T0, 11, 20), ("a", T0, 11, 20),                          # repeated row
    ("a", T0, 40, 41), ("a", T0, 41, 42), ("a", T0, 42, 40),      # cycle
    ("a", T0, 50, 50),                                             # blocks itself: not blocked
    ("a", T0, 60, 99),                                             # head without a row of its own
    ("a", T0, 70, None), ("a", T0, 70, 80), ("a", T0, 70, 75),    # several rows: smallest non-null blocker
    ("a", T1, 10, 20),                                             # another capture: no chain carried over
    ("b", T0, 10, 11), ("b", T0, 11, 10),                          # other server, two-session cycle
]


def _brute(edges):
    by_cap = {}
    for s, c, sess, b in set(edges):
        if b is None:
            continue
        cap = by_cap.setdefault((s, c), {})
        cap[sess] = min(cap.get(sess, b), b)
    out = set()
    for (s, c), m in by_cap.items():
        blocked = {k: v for k, v in m.items() if v != 0 and v != k}
        for sess in blocked:
            seen, cur, depth = {sess}, blocked[sess], 1
            cycle = False
            while cur in blocked:
                if cur in seen:
                    cycle = True
                    break
                seen.add(cur)
                cur, depth = blocked[cur], depth + 1
            out.add((s, c, sess, None if cycle else cur, None if cycle else depth, cycle))
    return out


def test_head_blocker_chains_match_python_walk(spark):
    df = spark.createDataFrame(EDGES, "server_name string, check_date timestamp, session_id int, "
                                      "blocking_session_id int")
    got = {tuple(r) for r in head_blocker_chains(df).collect()}
    assert got == _brute(EDGES)
    assert ("a", T0, 10, 30, 2, False) in got and ("a", T0, 40, None, None, True) in got


def test_head_blocker_chains_on_landed_rows(spark, data_root):
    req = Telemetry(spark, sf_dir(data_root, "odd")).active_requests
    edges = [tuple(r) for r in req.select("server_name", "check_date", "session_id", "blocking_session_id").collect()]
    got = {tuple(r) for r in head_blocker_chains(req).collect()}
    assert got == _brute(edges)


BATCH_DELTAS = {"wait": (W.wait_deltas, "wait_samples"), "file": (FL.file_deltas, "file_samples"),
                "counter": (C.counter_deltas, "counter_samples")}


@pytest.mark.parametrize("kind", ["wait", "file", "counter"])
def test_stream_deltas_equal_batch_over_on_time_rows(spark, data_root, kind):
    base = sf_dir(data_root, "sf0.001")
    root = os.path.join(tempfile.mkdtemp(prefix="fleetpulse-stream-"), kind)
    streamed = SD.run_delta_stream(spark, base, kind, root)
    job, table = BATCH_DELTAS[kind]
    landed = Telemetry(spark, base)[table]
    on_time = landed.where(F.col("landed_at") <= F.col("check_date") + F.expr("INTERVAL 2 HOURS"))
    cols = [c for c in streamed.columns if c != "physical_name"]
    rows = [tuple(r) for r in streamed.select(*cols).collect()]
    assert len(rows) > 0
    assert_same_rows(rows, [tuple(r) for r in job(on_time).select(*cols).collect()])
    again = SD.run_delta_stream(spark, base, kind, root)
    assert again.count() == len(rows)


def test_stream_reads_a_table_of_many_files(spark, data_root):
    base, scratch = sf_dir(data_root, "sf0.001"), tempfile.mkdtemp(prefix="fleetpulse-stream-files-")
    landed = Telemetry(spark, base).wait_samples
    landed.repartition(3).write.parquet(f"{scratch}/landed/wait_samples.parquet")
    streamed = SD.run_delta_stream(spark, f"{scratch}/landed", "wait", f"{scratch}/deltas")
    on_time = landed.where(F.col("landed_at") <= F.col("check_date") + F.expr("INTERVAL 2 HOURS"))
    rows = [tuple(r) for r in streamed.collect()]
    assert len(rows) > 0
    assert_same_rows(rows, [tuple(r) for r in W.wait_deltas(on_time).select(*streamed.columns).collect()])


def test_stream_follows_a_folder_that_lands_over_several_runs(spark, data_root):
    base, scratch = sf_dir(data_root, "sf0.001"), tempfile.mkdtemp(prefix="fleetpulse-stream-files-")
    on_time = Telemetry(spark, base).wait_samples.where(
        F.col("landed_at") <= F.col("check_date") + F.expr("INTERVAL 2 HOURS")).cache()
    first, last = on_time.agg(F.min("check_date"), F.max("check_date")).first()
    edges = [first + (last - first) * i / 4 for i in range(4)] + [last + dt.timedelta(seconds=1)]
    for i, (start, end) in enumerate(zip(edges, edges[1:])):
        on_time.where((F.col("check_date") >= start) & (F.col("check_date") < end)).coalesce(1) \
            .write.mode("append").parquet(f"{scratch}/landed/wait_samples.parquet")
        if i in (1, 3):
            streamed = SD.run_delta_stream(spark, f"{scratch}/landed", "wait", f"{scratch}/deltas", files_per_batch=1,
                                           complete=i == 3)
    rows = [tuple(r) for r in streamed.collect()]
    assert len(rows) > 0
    assert_same_rows(rows, [tuple(r) for r in W.wait_deltas(on_time).select(*streamed.columns).collect()])


def test_stream_findings_equal_batch_rules(spark, data_root):
    from fleetpulse.streaming import findings as SF

    base = sf_dir(data_root, "sf0.001")
    scratch = tempfile.mkdtemp(prefix="fleetpulse-stream-findings-")
    outputs = {}
    for kind in ("wait", "growth", "file"):
        root = os.path.join(scratch, kind)
        SD.run_delta_stream(spark, base, kind, root)
        outputs[kind] = f"{root}/out"
    got = SF.stream_findings(spark, outputs, os.path.join(scratch, "history"))
    t = Telemetry(spark, base)
    on_time = F.col("landed_at") <= F.col("check_date") + F.expr("INTERVAL 2 HOURS")
    of_waits = SF.findings_from_wait_deltas(W.wait_deltas(t.wait_samples.where(on_time)))
    expected = of_waits.unionByName(
        C.counter_findings(t.counter_samples.where(on_time))).unionByName(
        FL.slow_delta_findings(FL.file_deltas(t.file_samples.where(on_time), keep_path=True), of_waits))
    cols = expected.columns
    rows = [tuple(r) for r in got.select(*cols).collect()]
    assert len(rows) > 0
    assert_same_rows(rows, [tuple(r) for r in expected.collect()])
    again = SF.stream_findings(spark, outputs, os.path.join(scratch, "history"))
    assert again.count() == len(rows)


def test_stream_findings_count_counters_without_an_instance(spark):
    from fleetpulse.sources.schemas import SCHEMAS
    from fleetpulse.streaming import findings as SF

    scratch = tempfile.mkdtemp(prefix="fleetpulse-stream-findings-")
    # Made-up captures: the totals of server a only pass the limits with the rows that have no instance.
    rows = [(server, T0 + dt.timedelta(minutes=15 * i), f"SQLServer:{obj}", counter, instance, i * growth)
            for i in range(3) for server, obj, counter, instance, growth in [
                ("a", "SQL Statistics", "Batch Requests/sec  ", None, 2_000_000),
                ("a", "SQL Statistics", "SQL Compilations/sec", None, 500_000),
                ("a", "SQL Statistics", "SQL Re-Compilations/sec", "", 150_000),
                ("a", "SQL Statistics", "SQL Re-Compilations/sec", None, 150_000),
                ("b", "Access Methods", "Forwarded Records/sec", None if i else "", 900_000)]]
    landed = spark.createDataFrame(rows, "server_name string, check_date timestamp, object_name string, "
                                         "counter_name string, instance_name string, cntr_value long")
    landed = landed.withColumns({"cntr_type": F.lit(272696576), "landed_at": F.col("check_date")})
    landed.select(*SCHEMAS["counter_samples"].names).write.parquet(f"{scratch}/landed/counter_samples.parquet")
    SD.run_delta_stream(spark, f"{scratch}/landed", "growth", f"{scratch}/deltas")
    got = SF.stream_findings(spark, {"growth": f"{scratch}/deltas/out"}, f"{scratch}/history")
    expected = C.counter_findings(landed)
    assert sorted((r["server_name"], r["check_id"]) for r in got.collect()) == [
        ("a", 15), ("a", 15), ("a", 16), ("a", 16), ("b", 29)]
    assert_same_rows([tuple(r) for r in got.select(*expected.columns).collect()], [tuple(r) for r in expected.collect()])


class HeldState:
    """Stands in for the state of one group of a stream."""

    def __init__(self):
        self.exists, self.get, self.watermark = False, None, 0

    def getCurrentWatermarkMs(self):
        return self.watermark

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutTimestamp(self, at):
        pass


def test_a_backlog_of_captures_is_paired_at_once():
    """Captures wait in a small state, and the work of a group doesn't start anew for each of them."""
    calls = []

    def emit(pairs):
        calls.append(len(pairs))
        return SD.KINDS["counter"].emit(pairs)

    captures, series = 500, 20
    at = pd.date_range(T0, periods=captures, freq="15min").repeat(series)
    rows = pd.DataFrame({"server_name": "a", "check_date": at, "object_name": "SQLServer:Databases", "counter_name": "Log Growths",
                         "instance_name": [f"database {i}" for i in range(series)] * captures, "cntr_value": range(captures * series)})
    # Series 0 lacks a capture, so it has no pair there nor in the next one.
    rows = rows.drop(index=series * 7)
    marks = rows[["server_name", "check_date"]].drop_duplicates().reindex(columns=rows.columns)
    step = SD._make_step(replace(SD.KINDS["counter"], emit=emit), 60)
    state = HeldState()
    assert list(step(("a", 0), iter([rows, marks]), state)) == []
    assert len(state.get[0]) < 10 * len(rows)
    state.watermark = int(at[-1].timestamp() * 1000)  # all but the last capture are complete
    [out] = step(("a", 0), iter([]), state)
    assert len(out) == (captures - 2) * series - 2 and set(out["delta"]) == {series} and len(calls) == 1
    state.watermark += 1000
    [out] = step(("a", 0), iter([]), state)
    assert len(out) == series and set(out["check_date"]) == {at[-1]} and len(calls) == 2


def test_a_landed_table_is_paired_in_two_micro_batches(spark):
    """Each micro-batch visits the state of every server, so a whole table takes one to read it and one to pair it."""
    from fleetpulse.sources.schemas import SCHEMAS

    scratch = tempfile.mkdtemp(prefix="fleetpulse-stream-batches-")
    rows = [("a", T0 + dt.timedelta(minutes=15 * i), "CXPACKET", 10 + i, 1000 * (i + 1), 5) for i in range(4)]
    landed = spark.createDataFrame(rows, "server_name string, check_date timestamp, wait_type string, waiting_tasks_count long, "
                                         "wait_time_ms long, signal_wait_time_ms long")
    landed.withColumns({"max_wait_time_ms": F.lit(1), "landed_at": F.col("check_date")}).select(
        *[F.col(f.name).cast(f.dataType) for f in SCHEMAS["wait_samples"]]).write.parquet(f"{scratch}/landed/wait_samples.parquet")
    got = SD.run_delta_stream(spark, f"{scratch}/landed", "wait", f"{scratch}/deltas")
    assert [r["delta_wait_ms"] for r in got.collect()] == [1000] * 3
    assert len([f for f in os.listdir(f"{scratch}/deltas/checkpoint/commits") if f.isdigit()]) == 2


def test_rows_of_a_server_travel_packed():
    """However many rows a server lands, its buckets take a buffer each, and every bucket knows all captures."""
    captures, series = 50, 100
    at = pd.date_range(T0, periods=captures, freq="15min", tz="UTC").as_unit("us").repeat(series)
    rows = pa.Table.from_pandas(pd.DataFrame({
        "server_name": "a", "check_date": at, "wait_type": [f"wait {i}" for i in range(series)] * captures,
        "wait_time_ms": range(captures * series), "bucket": pd.Series(range(captures * series), dtype="int32") % series % 3}))
    [packed] = SD._pack_rows(4)(iter(rows.to_batches(max_chunksize=500)))
    assert packed["bucket"].to_pylist() == [0, 1, 2, 3] and set(packed["check_date"].to_pylist()) == {at[-1]}
    buckets = [SD._unpacked(buffer).to_pandas() for buffer in packed["rows"].to_pylist()]
    assert [b["check_date"].nunique() for b in buckets] == [captures] * 4
    assert [b["wait_type"].nunique() for b in buckets] == [34, 33, 33, 0]
    assert sorted(pd.concat(buckets)["wait_time_ms"].dropna()) == list(range(captures * series))
