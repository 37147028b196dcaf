"""CPU use from scheduler-monitor ring-buffer records.

Each record is XML text; `from_xml` parses it once per row on the JVM into a struct, and a missing
node stays null rather than reading as 0 (which would look like a fully busy server).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.core import idiv, seconds_crossed
from ..functions.findings import rule_findings, text

RECORD_SCHEMA = ("struct<_id:int, SchedulerMonitorEvent: struct<SystemHealth: "
                 "struct<ProcessUtilization:int, SystemIdle:int>>>")
SCHEDULER_MONITOR = "RING_BUFFER_SCHEDULER_MONITOR"


def parsed_records(ring: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Scheduler-monitor records of captures that have a snapshot, one row per record and capture.

    The cheap text filter runs before XML parsing, so other ring-buffer records are never parsed.
    """
    snaps = snapshots.select("server_name", "check_date", "cpu_ticks", "ms_ticks") \
        .dropDuplicates(["server_name", "check_date"])
    rec = (ring.where((F.col("ring_buffer_type") == SCHEDULER_MONITOR) & F.col("record").contains("<SystemHealth>"))
           .dropDuplicates(["server_name", "check_date", "timestamp", "record"])
           .join(snaps, ["server_name", "check_date"]))
    x = F.from_xml("record", RECORD_SCHEMA)
    rec = rec.withColumn("_x", x).select(
        "server_name", "check_date", "timestamp", "cpu_ticks", "ms_ticks",
        F.col("_x._id").alias("record_id"),
        F.col("_x.SchedulerMonitorEvent.SystemHealth.ProcessUtilization").alias("process_pct"),
        F.col("_x.SchedulerMonitorEvent.SystemHealth.SystemIdle").alias("idle_pct"))
    ticks_now = idiv("cpu_ticks", idiv("cpu_ticks", "ms_ticks"))
    age_ms = ticks_now - F.col("timestamp")
    return rec.select(
        "server_name", "check_date", "record_id", "process_pct", "idle_pct",
        (F.lit(100) - F.col("idle_pct") - F.col("process_pct")).cast("int").alias("other_pct"),
        F.timestamp_add("MILLISECOND", -age_ms, F.col("check_date")).alias("event_time"))


def cpu_records(ring: DataFrame, snapshots: DataFrame, n: int | None = 1000) -> DataFrame:
    """One row per server and record id (from the latest capture holding it); each server's n
    newest records, or all of them when n is None.

    The filter on a per-server row number is planned as a window group limit, so each partition
    keeps only its top n per server before the shuffle.
    """
    rec = parsed_records(ring, snapshots)
    latest = rec.withColumn("_r", F.row_number().over(
        Window.partitionBy("server_name", "record_id").orderBy(F.desc("check_date")))).where("_r = 1").drop("_r")
    if n is not None:
        latest = latest.withColumn("_k", F.row_number().over(
            Window.partitionBy("server_name").orderBy(F.desc("record_id")))).where(F.col("_k") <= n).drop("_k")
    return latest.select("server_name", F.col("record_id").cast("int"), F.col("process_pct").cast("int"),
                         F.col("idle_pct").cast("int"), "other_pct", "event_time")


def busy_at_capture(ring: DataFrame, snapshots: DataFrame) -> DataFrame:
    """CPU use (`busy`, in percent) at each capture, by its newest record."""
    return parsed_records(ring, snapshots).groupBy("server_name", "check_date").agg(
        (100 - F.max_by("idle_pct", "record_id")).alias("busy"))


def cpu_hourly_profile(ring: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Hourly mean and peak engine CPU and mean other-process CPU per server, over every record."""
    rec = cpu_records(ring, snapshots, n=None)
    return rec.groupBy("server_name", F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.avg("process_pct").alias("avg_process_pct"),
        F.max("process_pct").cast("int").alias("max_process_pct"), F.avg("other_pct").alias("avg_other_pct"))


def cpu_findings(ring: DataFrame, snapshots: DataFrame, waits: DataFrame | None = None) -> DataFrame:
    """Checks on the newest record of each capture: CPU report (23), high CPU (24) and CPU used
    by other processes (28, only in samples shorter than 30 s)."""
    rec = parsed_records(ring, snapshots)
    newest = rec.groupBy("server_name", "check_date").agg(
        F.max_by(F.struct("process_pct", "idle_pct"), "record_id").alias("_n"))
    newest = newest.select("server_name", "check_date", "_n.process_pct", "_n.idle_pct")
    busy = (F.lit(100) - F.col("idle_pct")).cast("long")
    other = (F.lit(100) - F.col("idle_pct") - F.col("process_pct")).cast("long")
    rules = [
        (F.lit(True), 23, 250, "Server Info", "CPU utilization",
         dict(details_int=busy, details=text(busy, "% busy, of which ", F.col("process_pct"), "% this engine"))),
        (busy >= 50, 24, 50, "Server Performance", "High CPU utilization", dict(details_int=busy, details=text(busy, "% busy"))),
    ]
    if waits is not None:
        newest = newest.join(_previous_wait_capture(newest.select("server_name", "check_date"), waits), ["server_name", "check_date"], "left")
        rules.append(((seconds_crossed("previous_check_date", "check_date") < 30) & (other >= 25),
                      28, 50, "Server Performance", "CPU used by other processes",
                      dict(details_int=other, details=text(other, "% of CPU used outside this engine"))))
    return rule_findings(newest, rules)


def _previous_wait_capture(captures: DataFrame, waits: DataFrame) -> DataFrame:
    """For each (server, check_date), the server's latest wait capture strictly before it.

    Both sides are capture lists (one row per capture), merged in one window per server.
    """
    w = waits.select("server_name", F.col("check_date").alias("t")).distinct().withColumn("_w", F.lit(1))
    c = captures.select("server_name", F.col("check_date").alias("t")).distinct().withColumn("_w", F.lit(0))
    both = w.unionByName(c)
    win = Window.partitionBy("server_name").orderBy("t", "_w").rowsBetween(Window.unboundedPreceding, -1)
    prev = both.withColumn("previous_check_date", F.max(F.when(F.col("_w") == 1, F.col("t"))).over(win))
    return prev.where(F.col("_w") == 0).select("server_name", F.col("t").alias("check_date"), "previous_check_date") \
        .where(F.col("previous_check_date").isNotNull())
