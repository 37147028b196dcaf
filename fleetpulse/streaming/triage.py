"""Triage of arriving captures that needs several tables at once.

Waits, files and counters land on their own schedules, and a slow file only counts beside the wait it causes. Each table
is therefore paired by its own stream, and a barrier holds a capture back until all three streams are past it. What
waits at the barrier are the written deltas, so no capture is kept in memory, and a table that stops landing
holds its findings back instead of giving wrong ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.core import seconds_crossed
from ..functions.findings import rule_findings, text, to_findings, union_findings, with_suite
from ..operators.files import slow_delta_findings
from ..sources.history import findings_history_append, read_findings_history
from ..sources.schemas import FINDING_COLUMNS
from .deltas import read_mark, run_delta_streams, write_mark
from .findings import findings_from_wait_deltas

INPUTS = ("wait", "file", "counter")


def _counter(object_ending: str, counter: str) -> Column:
    return (F.lower(F.rtrim("object_name")).endswith(object_ending.lower())
            & (F.lower(F.rtrim("counter_name")) == counter.lower()))


def pressure_findings(deltas: DataFrame) -> DataFrame:
    """Compilation (15, 16), forwarded records (29), in-memory pressure (31, 32) and suboptimal plans (33) of each capture
    pair, from counter deltas. A counter is added up over its instances; suboptimal plans count per instance."""
    d = deltas.withColumn("secs", seconds_crossed("previous_check_date", "check_date"))
    capture = ["server_name", "check_date", "secs"]
    summed = {"batches": _counter(":SQL Statistics", "Batch Requests/sec"),
              "compiles": _counter(":SQL Statistics", "SQL Compilations/sec"),
              "recompiles": _counter(":SQL Statistics", "SQL Re-Compilations/sec"),
              "forwarded": _counter(":Access Methods", "Forwarded Records/sec"),
              "collected": _counter("XTP Garbage Collection", "Rows processed/sec"),
              "aborted": _counter("XTP Transactions", "Transactions aborted/sec")}
    totals = d.groupBy(*capture).agg(*[F.sum(F.when(wanted, F.col("delta"))).alias(name) for name, wanted in summed.items()])
    secs = F.col("secs")
    busy = F.col("batches") > secs * 1000

    def growth(name: str, what: str) -> dict:
        return dict(details_int=F.col(name), details=text(F.col(name), f" {what} in ", secs, " s"))

    of_totals = rule_findings(totals, [
        (busy & (F.col("compiles") * 10 > F.col("batches")), 15, 50, "Server Performance",
         "Compilations are a large share of batches", growth("compiles", "compilations")),
        (busy & (F.col("recompiles") * 10 > F.col("batches")), 16, 50, "Server Performance",
         "Recompilations are a large share of batches", growth("recompiles", "recompilations")),
        (F.col("forwarded") > F.greatest(F.lit(100), secs * 100), 29, 40, "Table Problems",
         "Forwarded records are being fetched", growth("forwarded", "forwarded fetches")),
        (F.col("collected") > F.greatest(F.lit(100), secs * 100), 31, 50, "In-Memory OLTP",
         "Garbage collection of in-memory rows is busy", growth("collected", "rows processed")),
        (F.col("aborted") > F.greatest(F.lit(100), secs * 10), 32, 100, "In-Memory OLTP",
         "In-memory transactions are aborting", growth("aborted", "aborted transactions")),
    ])
    plans = (d.where(_counter(":Workload Group Stats", "Suboptimal plans/sec"))
             .groupBy(*capture, F.rtrim("instance_name").alias("instance")).agg(F.sum("delta").alias("plans"))
             .withColumn("most", F.max("plans").over(Window.partitionBy("server_name", "check_date"))))
    return union_findings([of_totals, to_findings(
        plans.where((F.col("plans") > secs * 10) & (F.col("most") > 100)), 33, 100, "Query Problems",
        "Plans are compiled as suboptimal", subject=F.col("instance"), **growth("plans", "suboptimal plans"))])


def triage_findings(waits: DataFrame, files: DataFrame, counters: DataFrame) -> DataFrame:
    """The findings of whole captures from their streamed deltas: slow files (11, 12) and counter pressure."""
    return union_findings([slow_delta_findings(files, findings_from_wait_deltas(waits)), pressure_findings(counters)])


def stream_triage(spark: SparkSession, base_dir: str, root: str, delay_hours: int = 2, files_per_batch: int | None = None,
                  complete: bool = True) -> DataFrame:
    """Process what has landed since the last run, and return the findings history at `root`.

    The three tables are read as streams side by side. Captures that all of them have completed since the last run get their
    findings, which replace any that a run stopped half way has already written. `complete` says that no more rows of the landed
    captures will come. While tables are still being landed, pass False: a capture then waits for the slowest of the tables.
    """
    roots = {kind: f"{root}/{kind}" for kind in INPUTS}
    deltas = list(run_delta_streams(spark, base_dir, roots, delay_hours, files_per_batch, complete).values())
    history, released = f"{root}/findings", f"{root}/released"
    if complete:
        last = [d.agg(F.max("check_date")).first()[0] for d in deltas]
        until = max((t + dt.timedelta(microseconds=1) for t in last if t is not None), default=None)
    else:
        marks = [read_mark(spark, f"{root}/{kind}/complete") for kind in INPUTS]
        until = None if None in marks else min(marks)
    since = read_mark(spark, released)
    if until is not None and (since is None or since < until):
        due = F.col("check_date") < until
        if since is not None:
            due = due & (F.col("check_date") >= since)
        found = triage_findings(*[d.where(due) for d in deltas])
        findings_history_append(spark, history, with_suite(found, "streamed"))
        write_mark(spark, released, until)
    return read_findings_history(spark, history).select(*FINDING_COLUMNS)
