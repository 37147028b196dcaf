"""The streamed triage: its barrier across three tables, and its limits on made-up counters."""

from __future__ import annotations

import datetime as dt
import tempfile

from conftest import assert_same_rows, sf_dir
from pyspark.sql import functions as F

from fleetpulse.operators import counters as C
from fleetpulse.operators import files as FL
from fleetpulse.operators import waits as W
from fleetpulse.sources.schemas import SCHEMAS
from fleetpulse.sources.telemetry import Telemetry
from fleetpulse.streaming import triage

NOW = dt.datetime(2026, 4, 20, 9, 0)
CAPTURES = 80
QUARTER = dt.timedelta(minutes=15)


def landed_tables(spark) -> dict:
    """Made-up captures of two servers, every 15 minutes. Server a is slow at every one of them; the captures of server b are
    as busy, but its disk wait is missing, so its files don't count. Every tenth capture of a lands too late."""
    waits, files, counters = [], [], []
    for i in range(CAPTURES):
        at = NOW + i * QUARTER
        for server, wait in (("a", "PAGEIOLATCH_SH"), ("b", "LCK_M_X")):
            row = {"server_name": server, "check_date": at, "landed_at": at + dt.timedelta(hours=3 if server == "a" and i % 10 == 5 else 0)}
            waits.append({**row, "wait_type": wait, "waiting_tasks_count": 1 + i, "wait_time_ms": 800_000 * (i + 1), "signal_wait_time_ms": 0})
            files.append({**row, "database_id": 5, "file_id": 1, "type": 0, "database_name": "db", "physical_name": "D:/db.mdf",
                          "num_of_reads": 100 * i, "io_stall_read_ms": 50_000 * i, "num_of_writes": 0, "io_stall_write_ms": 0})
            counters.append({**row, "object_name": "SQLServer:Access Methods", "counter_name": "Forwarded Records/sec  ",
                             "instance_name": "", "cntr_value": 900_000 * i, "cntr_type": 272696576})
    frames = {}
    for name, rows in (("wait_samples", waits), ("file_samples", files), ("counter_samples", counters)):
        schema = SCHEMAS[name]
        frames[name] = spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)
    return frames


def test_captures_wait_for_the_slowest_table(spark):
    tables = landed_tables(spark)
    folder, root = [tempfile.mkdtemp(prefix="fleetpulse-triage-") for _ in range(2)]

    def land(name: str, start: int, end: int) -> None:
        rows = tables[name].where((F.col("check_date") >= NOW + start * QUARTER) & (F.col("check_date") < NOW + end * QUARTER))
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")

    def expected(last: int) -> list[tuple]:
        """A late capture is lost: the next one then pairs with the one before it."""
        on_time = lambda i: i % 10 != 5
        found = [("a", NOW + i * QUARTER, 11, 500) for i in range(1, last) if on_time(i)]
        found += [("a", NOW + i * QUARTER, 29, 900_000 * (1 if on_time(i - 1) else 2)) for i in range(1, last) if on_time(i)]
        return sorted(found + [("b", NOW + i * QUARTER, 29, 900_000) for i in range(1, last)])

    def released(**options) -> list[tuple]:
        found = triage.stream_triage(spark, folder, root, files_per_batch=1, **options)
        return sorted(tuple(r) for r in found.select("server_name", "check_date", "check_id", "details_int").collect())

    land("counter_samples", 0, 60)
    land("wait_samples", 0, 40)
    land("file_samples", 0, 2)
    assert released(complete=False) == []  # the files have hardly begun
    land("file_samples", 2, 50)
    early = released(complete=False)
    # The waits end at capture 39, and two hours of them may still be incomplete.
    assert early == expected(31)
    land("wait_samples", 40, CAPTURES)
    land("file_samples", 50, CAPTURES)
    land("counter_samples", 60, CAPTURES)
    assert released() == expected(CAPTURES)
    assert released() == expected(CAPTURES)


def test_streamed_triage_equals_the_batch_rules(spark, data_root):
    base = sf_dir(data_root, "sf0.01")
    on_time = F.col("landed_at") <= F.col("check_date") + F.expr("INTERVAL 2 HOURS")
    t = Telemetry(spark, base)
    expected = triage.triage_findings(W.wait_deltas(t.wait_samples.where(on_time)),
                                      FL.file_deltas(t.file_samples.where(on_time), keep_path=True),
                                      C.counter_deltas(t.counter_samples.where(on_time)))
    rows = [tuple(r) for r in triage.stream_triage(spark, base, tempfile.mkdtemp(prefix="fleetpulse-triage-")).collect()]
    assert len(rows) > 0
    assert_same_rows(rows, [tuple(r) for r in expected.collect()])


def test_pressure_limits(spark):
    """The counters are made up: each lies just above or at the limit of its rule in a minute."""
    stats, plans = "SQLServer:SQL Statistics", "MSSQL$X:Workload Group Stats"
    deltas = [("a", stats, "Batch Requests/sec ", "", 60_001), ("a", stats, "SQL Compilations/sec", "", 6_001),
              ("a", stats, "SQL Re-Compilations/sec", "", 6_000),
              ("b", stats, "batch requests/sec", "", 60_000), ("b", stats, "SQL Compilations/sec", "", 60_000),
              ("a", "SQLServer:Access Methods", "Forwarded Records/sec", "", 6_001),
              ("b", "SQLServer:Access Methods", "Forwarded Records/sec", "", 6_000),
              ("a", "SQL Server XTP Garbage Collection", "Rows processed/sec", "1", 3_000),
              ("a", "SQL Server XTP Garbage Collection", "Rows processed/sec", "2", 3_001),
              ("a", "SQL Server XTP Transactions", "Transactions aborted/sec", "1", 601),
              ("b", "SQL Server XTP Transactions", "Transactions aborted/sec", "1", 600),
              ("a", plans, "Suboptimal plans/sec", "default ", 601), ("a", plans, "Suboptimal plans/sec", "internal", 600)]
    frame = spark.createDataFrame([(s, NOW, NOW - dt.timedelta(minutes=1), *rest) for s, *rest in deltas],
                                  "server_name string, check_date timestamp, previous_check_date timestamp, object_name string, "
                                  "counter_name string, instance_name string, delta long")
    got = triage.pressure_findings(frame).select("server_name", "check_id", "priority", "subject", "details_int").collect()
    assert sorted(tuple(r) for r in got) == [
        ("a", 15, 50, None, 6_001), ("a", 29, 40, None, 6_001), ("a", 31, 50, None, 6_001), ("a", 32, 100, None, 601),
        ("a", 33, 100, "default", 601)]
