"""Sampled findings that combine several inputs at one capture: memory pressure and server vitals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.core import idiv, seconds_crossed
from ..functions.findings import rule_findings, text, to_findings, union_findings
from .counters import capture_growth, grown_counters, object_suffix, trim_names
from .pairs import latest_capture
from .waits import sample_pairs, with_category


def _counter_value(obj: str, counter: str):
    return F.max(F.when((F.lower(object_suffix("object_name")) == obj.lower())
                        & (F.lower("counter_name") == counter.lower()), F.col("cntr_value")))


def memory_counters(counters: DataFrame) -> DataFrame:
    """The memory counters of each capture that `memory_pressure` reads, in one row."""
    return trim_names(counters).groupBy("server_name", "check_date").agg(
        _counter_value("Buffer Manager", "Page life expectancy").alias("_ple"),
        _counter_value("Memory Manager", "Free Memory (KB)").alias("_free_kb"),
        _counter_value("Memory Manager", "Total Server Memory (KB)").alias("_total_kb"),
        _counter_value("Memory Manager", "Target Server Memory (KB)").alias("_target_kb"),
        _counter_value("Memory Manager", "Maximum Workspace Memory (KB)").alias("_workspace_kb"))


def memory_pressure(counters: DataFrame, configs: DataFrame, snapshots: DataFrame, requests: DataFrame,
                    query_stats: DataFrame | None = None, free_floor_kb: int = 20480000000,
                    memory: DataFrame | None = None) -> DataFrame:
    """Page life (10), large free memory (34), target far below the cap (35), queued memory
    grants (39) and the memory-grant report (40), per capture; and, per capture of the query statistics, a plan cache
    whose oldest statement is under 15 minutes old (7). `memory` is the `memory_counters` of the counters, where the caller has
    it already."""
    per = memory_counters(counters) if memory is None else memory
    snaps = snapshots.dropDuplicates(["server_name", "check_date"]).select(
        "server_name", "check_date", "edition", "available_physical_memory_kb")
    maxmem = latest_capture(configs, ["configuration_id"]).where(
        F.lower(F.trim("name")) == "max server memory (mb)").groupBy("server_name").agg(
        F.max("value_in_use").alias("_max_mb"))
    j = per.join(snaps, ["server_name", "check_date"], "left").join(maxmem, "server_name", "left")
    of_memory = rule_findings(j, [
        (F.col("_ple") < 300,
         10, 50, "Server Performance", "Low page life expectancy",
         dict(details_int=F.col("_ple"),
              details=text("Pages stay in memory ", F.col("_ple"), " s"))),
        ((F.col("_free_kb") > free_floor_kb) & (F.col("_free_kb") * 10 >= F.col("_total_kb") * 3)
         & ~F.coalesce(F.col("edition"), F.lit("")).contains("Standard"),
         34, 50, "Server Performance", "Much memory is free",
         dict(details_int=F.col("_free_kb"),
              details=text(F.col("_free_kb"), " KB free of ", F.col("_total_kb"), " KB"))),
        ((F.col("_max_mb") * 2 >= F.col("_target_kb") / 1024 * 3) & (F.col("_max_mb") < 2147483647)
         & (F.col("_target_kb") * 10 < F.col("available_physical_memory_kb") * 8),
         35, 10, "Server Performance", "Target memory far below the configured maximum",
         dict(details_int=idiv("_target_kb", F.lit(1024)),
              details=text("Target ", idiv("_target_kb", F.lit(1024)), " MB, maximum ", F.col("_max_mb"), " MB"))),
    ])
    r = requests.dropDuplicates()
    grants = r.groupBy("server_name", "check_date").agg(
        F.count(F.col("grant_queue_id")).alias("_queued"),
        F.count(F.when(F.col("granted_memory_kb") > 0, 1)).alias("_granted"),
        F.sum(F.when(F.col("granted_memory_kb") > 0, F.col("granted_memory_kb"))).alias("_granted_kb"),
        F.min(F.when(F.col("granted_memory_kb") > 0, F.col("grant_request_time"))).alias("_oldest"))
    g = grants.join(per.select("server_name", "check_date", "_workspace_kb"), ["server_name", "check_date"], "left")
    workspace = F.when(F.coalesce(F.col("_workspace_kb"), F.lit(0)) == 0, F.lit(1024)).otherwise(F.col("_workspace_kb"))
    of_grants = rule_findings(g, [
        (F.col("_queued") > 0,
         39, 50, "Server Performance", "Queries wait for memory grants",
         dict(details_int=F.col("_queued"),
              details=text(F.col("_queued"), " requests queued for memory"))),
        (F.lit(True),
         40, 251, "Server Info", "Memory grants",
         dict(details_int=F.col("_granted"),
              details=text(F.col("_granted"), " grants, ",
                           F.round(F.coalesce(F.col("_granted_kb"), F.lit(0)) / 1024.0, 1), " MB, ",
                           F.round(F.coalesce(F.col("_granted_kb"), F.lit(0)) * 100.0 / workspace, 1), "% of workspace; oldest ", seconds_crossed("_oldest", "check_date"), " s"))),
    ])
    parts = [of_memory, of_grants]
    if query_stats is not None:
        oldest = query_stats.groupBy("server_name", "check_date").agg(F.min("creation_time").alias("_oldest"))
        emptied = oldest.where(F.col("_oldest") > F.col("check_date") - F.expr("INTERVAL 15 MINUTES"))
        parts.append(to_findings(emptied, 7, 50, "Query Problems", "Plan cache was recently emptied",
                                 details=text("The oldest cached statement was compiled at ", F.col("_oldest"))))
    return union_findings(parts)


def server_vitals(counters: DataFrame, waits: DataFrame, snapshots: DataFrame, file_samples: DataFrame,
                  expert: bool = False, growth: DataFrame | None = None) -> DataFrame:
    """Batch (19), compilation (25) and recompilation (26) rates, wait per core (20), and user
    database size (21) and count (22), per counter capture pair. `growth` is the `capture_growth` of the counters, where the
    caller has it already."""
    pairs = (capture_growth(counters) if growth is None else growth).where(F.col("secs") > 0)
    stats = grown_counters(pairs).where(F.lower(object_suffix("object_name")) == "sql statistics").withColumn(
        "_rate", idiv("delta", "secs")).withColumn("_c", F.lower("counter_name"))
    rates = [(19, "batch requests/sec", "Batch requests per second")]
    if expert:
        rates += [(25, "sql compilations/sec", "Compilations per second"),
                  (26, "sql re-compilations/sec", "Recompilations per second")]
    parts = [rule_findings(stats, [
        (F.col("_c") == name, cid, 250, "Server Info", title, dict(details_int=F.col("_rate"), details=text(F.col("_rate"), " per second")))
        for cid, name, title in rates])]
    caps = pairs.select("server_name", "check_date")
    wp = with_category(sample_pairs(waits), None).where(~F.col("is_ignorable"))
    wtot = wp.groupBy("server_name", "check_date", "secs").agg(F.sum("delta_wait_ms").alias("_ms"))
    cores = snapshots.dropDuplicates(["server_name", "check_date"]).select("server_name", "check_date", "scheduler_count")
    w = wtot.join(caps, ["server_name", "check_date"]).join(cores, ["server_name", "check_date"]) \
        .where(F.col("secs") > 0)
    per_core = idiv(idiv(idiv("_ms", F.lit(1000)), "scheduler_count"), "secs")
    parts.append(to_findings(w, 20, 250, "Server Info", "Wait time per core per second", details_int=per_core,
                             details=text(per_core, " s of waiting per core per second")))
    f = file_samples.dropDuplicates(["server_name", "check_date", "database_id", "file_id"]) \
        .where(F.col("database_id") > 4).join(caps, ["server_name", "check_date"])
    dbs = f.groupBy("server_name", "check_date").agg(
        F.call_function("div", F.sum("size"), F.lit(131072).cast("long")).alias("_gb"),
        F.count_distinct("database_id").alias("_n"))
    parts.append(rule_findings(dbs, [
        (F.lit(True), 21, 251, "Server Info", "User database size",
         dict(details_int=F.col("_gb"), details=text(F.col("_gb"), " GB in user databases"))),
        (F.lit(True), 22, 251, "Server Info", "User database count",
         dict(details_int=F.col("_n"), details=text(F.col("_n"), " user databases"))),
    ]))
    return union_findings(parts)
