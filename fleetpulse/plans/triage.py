"""Triage over other spans than a capture pair, and its detail reports.

`startup_triage` looks back to the service start, `instant_triage` at one capture alone, and `expert_triage` gives the
figures behind the sampled findings as one long table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.core import idiv, seconds_crossed
from ..functions.findings import text, to_findings, union_findings
from ..operators import counters as C
from ..operators import cpu as CPU
from ..operators import files as FL
from ..operators import waits as W
from ..operators import workload as Q
from ..sources.telemetry import Telemetry

CAPTURE = ["server_name", "check_date"]


def counter_label() -> Column:
    return F.concat_ws("|", "object_name", "counter_name", "instance_name")


def startup_triage(t: Telemetry, files: int = 5) -> DataFrame:
    """Per server, where time went since the service started: waits, the slowest files and the watched counters.

    It takes each server's latest capture that has both a snapshot and waits. Cumulative figures count from zero at the
    start, so one capture is enough.
    """
    snaps = t.server_snapshots.select(*CAPTURE, "start_time").dropDuplicates(CAPTURE)
    both = snaps.join(t.wait_samples.select(*CAPTURE).distinct(), CAPTURE, "left_semi")
    now = both.groupBy("server_name").agg(F.max_by(F.struct("check_date", "start_time"), "check_date").alias("_c")).select("server_name", "_c.*")
    now = now.withColumn("secs", seconds_crossed("start_time", "check_date"))

    def report(rows: DataFrame, name: str, order: list, subject: Column, operations: Column, amount: Column, mean: Column) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("server_name").orderBy(*order, subject))
        return rows.select(
            *CAPTURE, F.lit(name).alias("report"), rank.cast("int").alias("item_rank"), subject.alias("subject"),
            operations.cast("long").alias("operations"), amount.cast("double").alias("amount"), mean.cast("double").alias("mean_ms"),
            F.when(F.col("secs") != 0, amount / F.col("secs")).alias("per_second"))

    waits = (W.categorize_waits(t.wait_samples.join(now, CAPTURE, "left_semi"))
             .where(~F.col("is_ignorable") & (F.col("wait_time_ms") > 0) & (F.col("waiting_tasks_count") > 0)).join(now, CAPTURE))
    parts = [report(waits, "waits", [F.desc("wait_time_ms")], F.col("wait_type"), F.col("waiting_tasks_count"),
                    F.col("wait_time_ms") / 3_600_000.0, F.col("wait_time_ms") / F.col("waiting_tasks_count"))]
    of_files = t.file_samples.join(now, CAPTURE).dropDuplicates([*CAPTURE, "database_id", "file_id"])
    for name, operations, stall, moved in (("reads", "num_of_reads", "io_stall_read_ms", "bytes_read"),
                                           ("writes", "num_of_writes", "io_stall_write_ms", "bytes_written")):
        mean = F.coalesce(idiv(stall, operations), F.lit(0))
        ranked = report(of_files, name, [mean.desc(), "database_id", "file_id"], F.col("physical_name"), F.col(operations),
                        F.col(moved) / 1048576.0, mean)
        parts.append(ranked.where((F.col("item_rank") <= files) & (F.col("amount") >= 0.05)))
    counters = C.select_counters(t.counter_samples.join(now, CAPTURE, "left_semi")).where("cntr_value != 0")
    counters = counters.groupBy(*CAPTURE, counter_label().alias("label")).agg(F.max("cntr_value").alias("value")).join(now, CAPTURE)
    nothing = F.lit(None)
    parts.append(report(counters, "counters", [], F.col("label"), nothing, F.col("value").cast("double"), nothing))
    return reduce(DataFrame.unionByName, parts)


def expert_triage(t: Telemetry) -> DataFrame:
    """The detail reports on waits, files, counters and queries of every capture pair, one row per figure.

    A query's four deltas also show their share of the change of the whole plan cache.
    """
    def figures(df: DataFrame, report: Column | str, subject: Column, measures: list[str], share_of: dict[str, str] | None = None) -> DataFrame:
        shares = {m: F.try_divide(F.col(m).cast("double") * 100, F.col(total)) for m, total in (share_of or {}).items()}
        rows = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("amount"),
                         shares.get(m, F.lit(None)).cast("double").alias("pct")) for m in measures]
        report = F.lit(report) if isinstance(report, str) else report
        return df.select(*CAPTURE, report.alias("report"), subject.alias("subject"), F.inline(F.array(*rows))).where(F.col("amount").isNotNull())

    handle = lambda c: F.lower(F.hex(c))
    statement = F.concat_ws(":", handle("sql_handle"), handle("plan_handle"), "statement_start_offset", "statement_end_offset")
    totals = {c: f"all_{c}" for c in Q.DELTAS}
    scored = Q.score_queries(t.query_stat_samples).join(Q.cache_changes(t.query_stat_samples).withColumnsRenamed(totals), CAPTURE)
    return reduce(DataFrame.unionByName, [
        figures(W.wait_sample_report(t.wait_samples, t.server_snapshots), "waits", F.col("wait_type"),
                ["wait_s", "per_core_per_second", "signal_s", "signal_pct", "waits", "avg_ms_per_wait"]),
        figures(FL.file_stall_ranking(t.file_samples), F.concat("kind", F.lit("s")), F.concat_ws(":", "database_id", "file_id"),
                ["stall_rank", "avg_stall_ms", "mb"]),
        figures(C.watched(C.counter_sample_report(t.counter_samples)), "counters", counter_label(),
                ["first_value", "last_value", "delta", "per_second"]),
        figures(scored, "queries", statement, ["points", *Q.DELTAS], totals),
    ])


def instant_triage(t: Telemetry) -> DataFrame:
    """The informational findings of every snapshot that need no second capture: batches per second since the start (19), size
    (21) and number (22) of user databases, CPU (23) and pending memory grants (40). A table without rows for a
    capture gives no finding there."""
    snaps = t.server_snapshots.select(*CAPTURE, "start_time").dropDuplicates(CAPTURE)
    batches = (t.counter_samples.where(F.lower(F.rtrim("object_name")).endswith(":sql statistics")
                                       & (F.lower(F.rtrim("counter_name")) == "batch requests/sec"))
               .groupBy(*CAPTURE).agg(F.max("cntr_value").alias("batches")).join(snaps, CAPTURE)
               .withColumn("rate", idiv("batches", seconds_crossed("start_time", "check_date"))).where(F.col("rate").isNotNull()))
    user = F.col("database_id") > 4
    files = (t.file_samples.dropDuplicates([*CAPTURE, "database_id", "file_id"]).groupBy(*CAPTURE)
             .agg(idiv(F.coalesce(F.sum(F.when(user, F.col("size"))), F.lit(0)), F.lit(131072)).alias("gb"),
                  F.count_distinct(F.when(user, F.col("database_id"))).alias("databases")).join(snaps, CAPTURE))
    cpu = CPU.busy_at_capture(t.cpu_ring_records, t.server_snapshots)
    grants = (t.active_requests.dropDuplicates().groupBy(*CAPTURE)
              .agg(F.count(F.when(F.col("grant_request_time").isNotNull() & F.col("grant_queue_id").isNull(), 1)).alias("grants"))
              .join(snaps, CAPTURE))
    group = "Server Info"
    return union_findings([
        to_findings(batches, 19, 250, group, "Batch requests per second since the service start", details_int=F.col("rate"),
                    details=text(F.col("rate"), " batches per second")),
        to_findings(files, 21, 251, group, "Size of user databases", details_int=F.col("gb"), details=text(F.col("gb"), " GB")),
        to_findings(files, 22, 251, group, "Number of user databases", details_int=F.col("databases"),
                    details=text(F.col("databases"), " databases")),
        to_findings(cpu, 23, 250, group, "CPU use", details_int=F.col("busy"), details=text(F.col("busy"), "% busy")),
        to_findings(grants, 40, 251, group, "Memory grants", details_int=F.col("grants"), details=text(F.col("grants"), " granted requests")),
    ])
