"""Wait analytics: hand-worked cases on small built rows, and the pareto against reference SQL."""

from __future__ import annotations

import datetime as dt

from conftest import compare_with_sql, duck, sf_dir
from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from fleetpulse.functions import lookups
from fleetpulse.operators import counters, pairs
from fleetpulse.operators import waits as W
from fleetpulse.plans import jobs
from fleetpulse.sources.schemas import SCHEMAS

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _waits(spark, rows):
    full = []
    for server, ts, wt, tasks, ms, sig in rows:
        full.append(Row(server_name=server, check_date=ts, wait_type=wt, waiting_tasks_count=tasks, wait_time_ms=ms,
                        signal_wait_time_ms=sig, max_wait_time_ms=None, landed_at=ts))
    return spark.createDataFrame(full, SCHEMAS["wait_samples"])


def test_category_rules_match_python_form(spark):
    names = ["LCK_M_X", "PAGEIOLATCH_SH", "HADR_THROTTLE_LOG_RATE_GOVERNOR", "HADR_SYNC_COMMIT", "SLEEP_TASK",
             "BROKER_RECEIVE_WAITFOR", "BROKER_TO_FLUSH", "OLEDB", "SOS_SCHEDULER_YIELD", "FT_IFTS_SCHEDULER_IDLE_WAIT",
             "LCK_M_NEW", "LATCH_NEW", "SLEEP_NEW", "LCK_M_RX_U_LOW_PRIORITY", "TRAN_MARKLATCH_KP", "PREEMPTIVE_OS_X"]
    df = spark.createDataFrame([(n,) for n in names], "wait_type string")
    got = {r.wait_type: (r.wait_category, r.is_ignorable) for r in W.with_category(df).collect()}
    for n in names:
        assert got[n] == (lookups.category_of(n), n in lookups.IGNORABLE_WAITS)
    assert got["OLEDB"][0] == "Other" and got["LCK_M_X"][0] == "Lock"
    assert {got[n][0] for n in ("LCK_M_NEW", "LATCH_NEW", "SLEEP_NEW")} == {"Other"}


def test_deltas_drop_reset_and_long_gap(spark):
    m = dt.timedelta(minutes=1)
    rows = [("A", T0, "WRITELOG", 1, 100, 10), ("A", T0 + 15 * m, "WRITELOG", 2, 400, 20),
            ("A", T0 + 30 * m, "WRITELOG", 3, 50, 5), ("A", T0 + 120 * m, "WRITELOG", 4, 900, 50)]
    out = W.wait_deltas(_waits(spark, rows)).collect()
    assert [(r.delta_wait_ms, r.secs) for r in out] == [(300, 900)]


def test_minute_boundary_counts_one(spark):
    rows = [("A", T0 + dt.timedelta(seconds=59), "WRITELOG", 1, 100, 0),
            ("A", T0 + dt.timedelta(seconds=60), "WRITELOG", 2, 200, 0)]
    out = W.wait_deltas(_waits(spark, rows)).collect()
    assert [(r.delta_wait_ms, r.secs) for r in out] == [(100, 1)]


def test_servers_never_pair_with_each_other(spark):
    m = dt.timedelta(minutes=1)
    rows = [("A", T0, "WRITELOG", 1, 100, 0), ("B", T0 + 5 * m, "WRITELOG", 1, 100, 0),
            ("A", T0 + 15 * m, "WRITELOG", 2, 200, 0), ("B", T0 + 20 * m, "WRITELOG", 2, 300, 0)]
    out = sorted((r.server_name, r.delta_wait_ms) for r in W.wait_deltas(_waits(spark, rows)).collect())
    assert out == [("A", 100), ("B", 200)]


def test_missing_series_in_previous_capture_does_not_bridge(spark):
    m = dt.timedelta(minutes=1)
    rows = [("A", T0, "WRITELOG", 1, 100, 0), ("A", T0 + 15 * m, "CXPACKET", 1, 100, 0),
            ("A", T0 + 30 * m, "WRITELOG", 2, 300, 0)]
    assert W.wait_deltas(_waits(spark, rows)).count() == 0


def test_pareto_cut(spark):
    rows = [("A", T0, w, 1, ms, 0) for w, ms in [("W1", 700), ("W2", 200), ("W3", 60), ("W4", 40)]]
    out = W.wait_pareto(_waits(spark, rows)).orderBy("wait_rank").collect()
    assert [r.wait_type for r in out] == ["W1", "W2", "W3"]
    rows = [("A", T0, w, 1, ms, 0) for w, ms in [("W1", 950), ("W2", 50)]]
    assert [r.wait_type for r in W.wait_pareto(_waits(spark, rows)).collect()] == ["W1"]


def test_pareto_lone_wait_without_tasks(spark):
    out = W.wait_pareto(_waits(spark, [("A", T0, "W1", 0, 500, None)])).collect()
    assert len(out) == 1
    assert float(out[0].percentage) == 100.0 and out[0].avg_wait_s is None and out[0].signal_s is None


def test_fleet_isolation(spark, data_root):
    base = sf_dir(data_root, "sf0.01")
    full = jobs.fleet_wait_pareto(spark, base)
    servers = [r.server_name for r in full.select("server_name").distinct().collect()]
    waits = spark.read.parquet(f"{base}/wait_samples.parquet")
    parts = None
    for s in servers:
        p = W.fleet_wait_pareto(waits.where(waits.server_name == s))
        parts = p if parts is None else parts.unionByName(p)
    if parts is not None:
        assert sorted(map(tuple, full.collect())) == sorted(map(tuple, parts.collect()))


def test_fleet_wait_pareto_matches_reference_sql(spark, data_root):
    for sf in ("sf0.001", "sf0.01"):
        base = sf_dir(data_root, sf)
        n = compare_with_sql(jobs.fleet_wait_pareto(spark, base), duck(base), W.FLEET_WAIT_PARETO_SQL, tol=0.011)
        assert n > 0


def test_pairing_sorts_its_rows_once(spark):
    """A task holds its rows in one sort, not also in hash aggregates; repeated rows and rows without a time count once."""
    later, last = [T0 + dt.timedelta(minutes=15 * i) for i in (1, 2)]
    rows = [("a", T0, "x", 1), ("a", T0, "x", 1), ("a", later, "x", 4), ("a", later, "x", 4), ("a", last, "x", 9), ("a", None, "x", 2),
            ("a", None, "x", 2), (None, T0, "x", 1), (None, T0, "x", 1), ("a", T0, None, 5), ("a", T0, None, 5)]
    df = spark.createDataFrame(rows, "server_name string, check_date timestamp, series string, value long")
    single = pairs.dedup_for_pairing(df, ["series"])
    assert sorted(map(str, map(tuple, single.collect()))) == sorted(map(str, set(rows)))
    series = Window.partitionBy("server_name", "series").orderBy("check_date")
    plan = single.withColumn("before", F.lag("value").over(series))._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Aggregate"), plan.count("Exchange"), plan.count("Sort ")) == (0, 1, 1)


def test_large_counter_tables_are_dealt_by_their_rows(spark, monkeypatch):
    """Names repeat so much that compressed sizes say little about what a task has to sort."""
    rows = [("a", T0 + dt.timedelta(minutes=15 * i), "SQLServer:Databases", "Log Growths", f"database {d}", 10 * i, 272696576)
            for i in range(3) for d in range(20)]
    landed = spark.createDataFrame(rows, "server_name string, check_date timestamp, object_name string, counter_name string, "
                                         "instance_name string, cntr_value long, cntr_type int")
    small = counters.counter_deltas(landed)
    monkeypatch.setattr(pairs, "ROWS_PER_TASK", 5)
    large = counters.counter_deltas(landed)
    assert large.rdd.getNumPartitions() >= 12 > small.rdd.getNumPartitions()
    assert sorted(large.collect()) == sorted(small.collect()) and large.count() == 40


def test_growth_of_large_counter_tables_is_dealt_by_their_rows(spark, monkeypatch):
    """The arrays of all captures would else gather in as few tasks as their compressed size suggests."""
    rows = [("a", T0 + dt.timedelta(minutes=15 * i), "SQLServer:Databases", name, f"database {d}", 10 * i, 272696576)
            for i in range(4) for name in ("Log Growths", "Transactions") for d in range(8)]
    landed = spark.createDataFrame(rows, "server_name string, check_date timestamp, object_name string, counter_name string, "
                                         "instance_name string, cntr_value long, cntr_type int")
    small = counters.capture_growth(landed)
    monkeypatch.setattr(pairs, "ROWS_PER_TASK", 5)
    large = counters.capture_growth(landed)
    assert large.rdd.getNumPartitions() >= 13 > small.rdd.getNumPartitions()
    grown = [sorted(counters.grown_counters(growth).collect()) for growth in (small, large)]
    assert grown[0] == grown[1] and len(grown[0]) == 24 and large.count() == 3
