"""Values on the edges: quotients rounded once, figures too large for a report, characters cut in half, padded names."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

from pyspark.sql import functions as F

from fleetpulse.functions.core import ratio
from fleetpulse.operators import counters, workload

AT = dt.datetime(2026, 4, 1, 9, 0)


def half_away(x: Fraction, places: int) -> Fraction:
    scaled = abs(x) * 10**places
    return (-1 if x < 0 else 1) * Fraction(int(scaled + Fraction(1, 2)), 10**places)


def test_ratio_is_rounded_once(spark):
    rng = random.Random(1)
    rows = [(5529239, 2086856 * 1000), (1, 3), (-1, 2000), (1, 2000), (7, 0), (None, 1), (1, None), (10**15, 7), (-5, -10_000)]
    rows += [(rng.randint(-10**9, 10**12), rng.choice([-1, 1]) * rng.randint(1, 10**10)) for _ in range(500)]
    rows += [(k * 10**6 + 5 * rng.randint(0, 10) - rng.randint(0, 1), 10**10) for k in range(300)]
    got = spark.createDataFrame(rows, "a long, b long").select("a", "b", ratio("a", "b", 4).alias("r")).collect()
    for r in got:
        expected = half_away(Fraction(r["a"], r["b"]), 4) if r["b"] and r["a"] is not None else None
        assert (None if r["r"] is None else Fraction(r["r"])) == expected, r


def test_ratio_too_large_for_its_column_is_null(spark):
    got = spark.createDataFrame([(100_000, 1), (5, 2)], "a long, b long").select(ratio("a", "b", 1, 4).alias("r")).collect()
    assert [None if r["r"] is None else float(r["r"]) for r in got] == [None, 2.5]


def test_statement_cut_inside_a_character(spark):
    batch = "ab😀cd😀"  # UTF-16 code units: a b 😀😀 c d 😀😀
    cuts = {(0, -1): batch, (2, 4): "b�", (6, -1): "�cd😀", (6, 12): "�cd�", (8, 10): "cd", (8, 100): "cd😀",
            (6, 6): "�", (10, 4): "", (50, -1): ""}
    rows = spark.createDataFrame([(batch, *c) for c in cuts] + [(None, 0, -1)], "batch string, start long, end long")
    cut = workload.statement_text_expr(F.col("batch"), F.col("start"), F.col("end"))
    got = {(r["start"], r["end"]): r["cut"] for r in rows.where("batch is not null").select("start", "end", cut.alias("cut")).collect()}
    assert got == cuts
    assert rows.where("batch is null").select(cut.alias("cut")).first()["cut"] is None


def test_memory_report_reads_each_counter_of_its_own_object(spark):
    rows = [("SQLServer:Buffer Manager", "Page life expectancy", None, 900), ("SQLServer:Buffer Node", "Page life expectancy", "000", 800),
            ("SQLServer:Buffer Manager", "Database pages", "", 1280), ("SQLServer:Buffer Node", "Database pages", "000", 128)]
    landed = spark.createDataFrame([("s", AT, o, c.ljust(128), i, v, 65792, AT) for o, c, i, v in rows],
                                   "server_name string, check_date timestamp, object_name string, counter_name string, instance_name string, "
                                   "cntr_value long, cntr_type int, landed_at timestamp")
    no_snapshots = spark.createDataFrame([], "server_name string, check_date timestamp, is_physical_memory_low boolean, is_virtual_memory_low boolean")
    no_settings = spark.createDataFrame([], "server_name string, check_date timestamp, configuration_id long, name string, value_in_use long")
    got = {r["name"]: r["value"] for r in counters.memory_report(landed, no_snapshots, no_settings).collect()}
    assert got == {"Page Life Expectancy": 900.0, "Database pages (MB)": 10.0}


def test_log_usage_matches_padded_names(spark):
    values = {"Log File(s) Size (KB)": 2048, "Log File(s) Used Size (KB)": 1024}
    landed = spark.createDataFrame([("s", AT, "SQLServer:Databases", c, "Sales", v, 65792, AT) for c, v in values.items()],
                                   "server_name string, check_date timestamp, object_name string, counter_name string, instance_name string, "
                                   "cntr_value long, cntr_type int, landed_at timestamp")
    segments = spark.createDataFrame([("s", AT, " SALES ", 4, 1, 3)],
                                     "server_name string, check_date timestamp, database_name string, total_vlfs long, free_vlfs long, used_vlfs long")
    row = counters.log_usage(landed, segments).first()
    assert (float(row["log_size_mb"]), float(row["log_used_pct"]), row["total_vlfs"]) == (2.0, 50.0, 4)


def test_recently_emptied_plan_cache_is_found_per_capture(spark, data_root):
    from conftest import sf_dir

    from fleetpulse.operators.sampled import memory_pressure
    from fleetpulse.sources.telemetry import Telemetry

    t = Telemetry(spark, sf_dir(data_root, "sf0.001"))
    ages = [("old", 16), ("old", 1), ("edge", 15), ("new", 14), ("new", 2)]
    cached = spark.createDataFrame([(s, AT, AT - dt.timedelta(minutes=m)) for s, m in ages],
                                   "server_name string, check_date timestamp, creation_time timestamp")
    found = memory_pressure(t.counter_samples, t.config_values, t.server_snapshots, t.active_requests, cached)
    assert [tuple(r) for r in found.where("check_id = 7").select("server_name", "check_date", "priority").collect()] == [("new", AT, 50)]
