"""Performance counters: watchlist selection, capture-pair deltas, typed values and findings.

Counter names land right-padded with spaces and object names carry an instance prefix
(`SQLServer:` or `MSSQL$NAME:`); every match here is on trimmed names, and object matches ignore
that prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import lookups
from ..functions.core import idiv, ratio
from ..functions.findings import rule_findings, text, union_findings
from .pairs import deal, dedup_for_pairing, pair_captures, tasks_for

SERIES = ["object_name", "counter_name", "instance_name"]

RAW = (65792, 65536)
RATE = (272696576, 272696320)
AVERAGE = 1073874176
RATIO = 537003264
BASE = 1073939712


def object_suffix(c: Column | str = "object_name") -> Column:
    """The object name without its instance prefix (text up to and including the first ':')."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.instr(c, ":") > 0, F.substr(c, F.instr(c, ":") + 1)).otherwise(c)


def trim_names(counters: DataFrame) -> DataFrame:
    return counters.select(
        "server_name", "check_date", F.rtrim("object_name").alias("object_name"),
        F.rtrim("counter_name").alias("counter_name"), F.rtrim("instance_name").alias("instance_name"),
        "cntr_value", "cntr_type")


def select_counters(counters: DataFrame, watchlist: DataFrame | None = None) -> DataFrame:
    """Keep watched counters. A null watched instance matches every instance; a null landed
    instance matches only a null watched instance. Matching is trimmed and case-blind."""
    return watched(trim_names(counters).dropDuplicates(), watchlist).select(
        "server_name", "check_date", *SERIES, "cntr_value", "cntr_type")


def watched(rows: DataFrame, watchlist: DataFrame | None = None) -> DataFrame:
    """The rows, with trimmed names, of watched counters."""
    if watchlist is None:
        watchlist = F.broadcast(lookups.watchlist_df(rows.sparkSession))
    wl = (watchlist.select(
        F.lower(F.rtrim("object_name")).alias("_wo"), F.lower(F.rtrim("counter_name")).alias("_wc"),
        F.lower(F.rtrim("instance_name")).alias("_wi")))
    keyed = rows.withColumn("_ro", F.lower(F.rtrim(object_suffix("object_name")))) \
        .withColumn("_rc", F.lower(F.col("counter_name"))).withColumn("_ri", F.lower(F.col("instance_name")))
    cond = ((keyed["_ro"] == wl["_wo"]) & (keyed["_rc"] == wl["_wc"])
            & (wl["_wi"].isNull() | (keyed["_ri"] == wl["_wi"])))
    return keyed.join(wl, cond, "left_semi").select(*rows.columns)


def _counter_pairs(counters: DataFrame, null_instances_pair: bool) -> DataFrame:
    rows = trim_names(counters)
    captures = rows.select("server_name", "check_date")
    if not null_instances_pair:
        rows = rows.where(F.col("instance_name").isNotNull())
    tasks = tasks_for(counters)
    rows = dedup_for_pairing(rows, SERIES, tasks)
    return pair_captures(rows, SERIES, ["cntr_value"], captures=captures, carry=["cntr_type"], tasks=tasks)


def counter_deltas(counters: DataFrame, max_minutes: int = 60) -> DataFrame:
    """Counter deltas and per-second rates for adjacent captures 1 to `max_minutes` minutes apart.

    Negative deltas are kept (a counter that fell is still information); null instances never pair.
    """
    p = _counter_pairs(counters, null_instances_pair=False).where(F.col("minutes").between(1, max_minutes))
    delta = F.col("cntr_value") - F.col("prev_cntr_value")
    return p.select(
        "server_name", "check_date", "previous_check_date", *SERIES, "cntr_type",
        F.col("cntr_value").alias("value"), F.col("prev_cntr_value").alias("previous_value"),
        delta.alias("delta"), F.try_divide(delta.cast("double"), F.col("secs")).alias("per_second"), "secs")


def counter_sample_report(counters: DataFrame) -> DataFrame:
    """Per capture pair, counters that changed; null instances pair with null instances."""
    p = _counter_pairs(counters, null_instances_pair=True)
    delta = F.col("cntr_value") - F.col("prev_cntr_value")
    return p.where(delta != 0).select(
        "server_name", "check_date", "previous_check_date", *SERIES,
        F.col("prev_cntr_value").alias("first_value"), F.col("cntr_value").alias("last_value"),
        delta.alias("delta"),
        F.when(F.col("secs") != 0, delta.cast("double") / F.col("secs")).alias("per_second"))


def counter_actuals(deltas: DataFrame, tasks: int | None = None) -> DataFrame:
    """Turn counter deltas into what their counter types mean.

    Averages divide by the delta of their base counter (matched on the name before '(' plus
    'base'), ratios by their base (the full name plus ' base'), rates by elapsed seconds; raw
    values are read as landed. Zero deltas and zero base deltas give no row, except for raw values.
    `tasks` is the `pairs.tasks_for` of a large counter table.
    """
    key = ["server_name", "check_date", "object_name", "instance_name"]
    bases = deltas.where(F.col("cntr_type") == BASE).select(
        *key, F.lower(F.rtrim("counter_name")).alias("_bkey"), F.col("delta").alias("base_delta"))
    if tasks is not None:
        bases = deal(bases, tasks, *key, "_bkey")
    avg_key = F.lower(F.concat(F.substring_index("counter_name", "(", 1), F.lit("base")))
    ratio_key = F.lower(F.concat(F.col("counter_name"), F.lit(" base")))
    typed = deltas.where(F.col("cntr_type") != BASE).withColumn(
        "_bkey", F.when(F.col("cntr_type") == AVERAGE, avg_key).when(F.col("cntr_type") == RATIO, ratio_key))
    joined = typed.join(bases, [*key, "_bkey"], "left")
    value = (F.when(F.col("cntr_type").isin(*RAW), F.col("value").cast("decimal(38,3)"))
             .when((F.col("delta") == 0), None)
             .when(F.col("cntr_type") == AVERAGE,
                   F.when(F.col("base_delta") != 0, idiv("delta", "base_delta")).cast("decimal(38,3)"))
             .when(F.col("cntr_type") == RATIO, ratio("delta", "base_delta", 3, 38))
             .when(F.col("cntr_type").isin(*RATE), idiv("delta", "secs").cast("decimal(38,3)")))
    return (joined.withColumn("actual_value", value).where(F.col("actual_value").isNotNull())
            .select("server_name", "check_date", "object_name", "counter_name", "instance_name", "cntr_type",
                    "actual_value"))


# ----------------------------------------------------------------------------------------------
# Findings from counter deltas of a sample
# ----------------------------------------------------------------------------------------------

def _is(obj_suffix: str, counter: str) -> Column:
    return ((F.lower(object_suffix("object_name")) == obj_suffix.lower())
            & (F.lower(F.col("counter_name")) == counter.lower()))


#: The counters, in lower case, whose growth any sampled rule reads.
GROWTH_COUNTERS = ["log growths", "log shrinks", "batch requests/sec", "sql compilations/sec", "sql re-compilations/sec",
                   "forwarded records/sec", "rows processed/sec", "transactions aborted/sec", "suboptimal plans/sec"]


def capture_growth(counters: DataFrame) -> DataFrame:
    """One row for each capture pair, with the growth of the counters that sampled rules read as an array.

    A capture without any of them has an empty array. The array holds two counters for each database of the server and a few
    more, so all rules can share one pass over the counters.
    """
    series = F.struct(*SERIES, (F.col("cntr_value") - F.col("prev_cntr_value")).alias("delta"))
    capture, tasks = ["server_name", "check_date", "secs"], tasks_for(counters)
    grown = _counter_pairs(counters, null_instances_pair=True).select(
        *capture, F.when(F.lower("counter_name").isin(GROWTH_COUNTERS), series).alias("series"))
    if tasks is not None:  # else a few tasks would gather the arrays of all captures
        grown = deal(grown, tasks, *capture)
    return grown.groupBy(*capture).agg(F.collect_list("series").alias("series"))


def grown_counters(growth: DataFrame) -> DataFrame:
    """One row per counter of `capture_growth`."""
    return growth.select("server_name", "check_date", "secs", F.inline("series"))


def counter_findings(counters: DataFrame, growth: DataFrame | None = None) -> DataFrame:
    """Threshold rules on counter growth between a capture and the server's previous one.

    `growth` is the `capture_growth` of the counters, where the caller has it already.
    """
    return growth_findings(grown_counters(capture_growth(counters) if growth is None else growth))


def growth_findings(deltas: DataFrame) -> DataFrame:
    """The threshold rules over counter deltas: `delta` in `secs` seconds for each counter of a capture."""
    p = deltas.where(F.col("secs") > 0)
    cap = ["server_name", "check_date", "secs"]
    logs = p.where((F.lower(object_suffix("object_name")) == "databases") & (F.col("instance_name") != "_Total")
                   & (F.col("delta") > 0))
    of_logs = rule_findings(logs, [
        (_is("Databases", "Log Growths"), 13, 1, "Maintenance", "Transaction log grew during the sample",
         dict(database=F.col("instance_name"), details_int=F.col("delta"),
              details=text("The log grew ", F.col("delta"), " time(s) in ", F.col("secs"), " s"))),
        (_is("Databases", "Log Shrinks"), 14, 1, "Maintenance", "Transaction log shrank during the sample",
         dict(database=F.col("instance_name"), details_int=F.col("delta"),
              details=text("The log shrank ", F.col("delta"), " time(s) in ", F.col("secs"), " s"))),
    ])

    def total(obj, counter, alias):
        return F.sum(F.when(_is(obj, counter), F.col("delta"))).alias(alias)

    agg = p.groupBy(*cap).agg(
        total("SQL Statistics", "Batch Requests/sec", "batches"),
        total("SQL Statistics", "SQL Compilations/sec", "compiles"),
        total("SQL Statistics", "SQL Re-Compilations/sec", "recompiles"),
        total("Access Methods", "Forwarded Records/sec", "forwarded"),
        F.sum(F.when(F.lower(F.col("object_name")).contains("xtp garbage collection")
                     & (F.lower(F.col("counter_name")) == "rows processed/sec"), F.col("delta"))).alias("gc_rows"),
        F.sum(F.when(F.lower(F.col("object_name")).contains("xtp transactions")
                     & (F.lower(F.col("counter_name")) == "transactions aborted/sec"), F.col("delta"))).alias("aborts"),
        total("Workload Group Stats", "Suboptimal plans/sec", "suboptimal"),
        F.max(F.when(_is("Workload Group Stats", "Suboptimal plans/sec"), F.col("delta"))).alias("suboptimal_max"),
    )
    secs = F.col("secs")
    return union_findings([of_logs, rule_findings(agg, [
        ((F.col("batches") > secs * 1000) & (F.col("compiles") * 10 > F.col("batches")),
         15, 50, "Server Performance", "Compilations are a large share of batches",
         dict(details_int=idiv("compiles", "secs"),
              details=text(F.col("compiles"), " compilations for ", F.col("batches"), " batches"))),
        ((F.col("batches") > secs * 1000) & (F.col("recompiles") * 10 > F.col("batches")),
         16, 50, "Server Performance", "Recompilations are a large share of batches",
         dict(details_int=idiv("recompiles", "secs"),
              details=text(F.col("recompiles"), " recompilations for ", F.col("batches"), " batches"))),
        (F.col("forwarded") > F.greatest(F.lit(100), secs * 100),
         29, 40, "Table Problems", "Forwarded records are being fetched",
         dict(details_int=F.col("forwarded"),
              details=text(F.col("forwarded"), " forwarded fetches"))),
        (F.col("gc_rows") > F.greatest(F.lit(100), secs * 100),
         31, 50, "In-Memory OLTP", "Garbage collection of in-memory rows is busy",
         dict(details_int=F.col("gc_rows"),
              details=text(F.col("gc_rows"), " rows processed"))),
        (F.col("aborts") > F.greatest(F.lit(100), secs * 10),
         32, 100, "In-Memory OLTP", "In-memory transactions are aborting",
         dict(details_int=F.col("aborts"),
              details=text(F.col("aborts"), " aborted transactions"))),
        ((F.col("suboptimal") > secs * 10) & (F.col("suboptimal_max") > 100),
         33, 100, "Query Problems", "Plans are compiled as suboptimal",
         dict(details_int=F.col("suboptimal"),
              details=text(F.col("suboptimal"), " suboptimal plans"))),
    ])])


# ----------------------------------------------------------------------------------------------
# Memory report and log usage
# ----------------------------------------------------------------------------------------------

# Memory counters of the report: (object, counter name, report label, instance, divisor of the landed value).
# KB counters are shown in GB (/ 1048576) or MB (/ 1024); page counts are 8 KB pages shown in MB.
MEMORY_REPORT_COUNTERS = [
    ("Memory Manager", "Total Server Memory (KB)", "Total Server Memory (GB)", None, 1048576.0),
    ("Memory Manager", "Target Server Memory (KB)", "Target Server Memory (GB)", None, 1048576.0),
    ("Memory Manager", "Connection Memory (KB)", "Connection Memory (MB)", None, 1024.0),
    ("Memory Manager", "Lock Memory (KB)", "Lock Memory (MB)", None, 1024.0),
    ("Memory Manager", "SQL Cache Memory (KB)", "SQL Cache Memory (MB)", None, 1024.0),
    ("Memory Manager", "Optimizer Memory (KB)", "Optimizer Memory (MB)", None, 1024.0),
    ("Memory Manager", "Granted Workspace Memory (KB)", "Granted Workspace Memory (MB)", None, 1024.0),
    ("Cursor Manager by Type", "Cursor memory usage", "Cursor memory usage (MB)", "_Total", 1024.0),
    ("Buffer Manager", "Total pages", "Total pages Size (MB)", None, 128.0),
    ("Buffer Manager", "Database pages", "Database pages (MB)", None, 128.0),
    ("Buffer Manager", "Free pages", "Free pages (MB)", None, 128.0),
    ("Buffer Manager", "Reserved pages", "Reserved pages (MB)", None, 128.0),
    ("Buffer Manager", "Stolen pages", "Stolen pages (MB)", None, 128.0),
    ("Plan Cache", "Cache Pages", "Cache Pages (MB)", "_Total", 128.0),
    ("Buffer Manager", "Page life expectancy", "Page Life Expectancy", None, 1.0),
    ("Buffer Manager", "Free list stalls/sec", "Free list stalls/sec", None, 1.0),
    ("Buffer Manager", "Checkpoint pages/sec", "Checkpoint pages/sec", None, 1.0),
    ("Buffer Manager", "Lazy writes/sec", "Lazy writes/sec", None, 1.0),
    ("Memory Manager", "Memory Grants Pending", "Memory Grants Pending", None, 1.0),
    ("Memory Manager", "Memory Grants Outstanding", "Memory Grants Outstanding", None, 1.0),
]


def memory_report(counters: DataFrame, snapshots: DataFrame, configs: DataFrame) -> DataFrame:
    """Per capture, (name, value) rows: memory counters in GB or MB, low-memory flags, the memory
    settings and the buffer cache hit ratio. A counter that did not land gives no row."""
    spark = counters.sparkSession
    spec = F.broadcast(spark.createDataFrame(
        [(o.lower(), c.lower(), label, inst, div) for o, c, label, inst, div in MEMORY_REPORT_COUNTERS],
        "_o string, _c string, name string, _inst string, _div double"))
    rows = trim_names(counters).dropDuplicates()
    rows = rows.withColumn("_c", F.lower("counter_name")).withColumn("_o", F.lower(F.rtrim(object_suffix("object_name"))))
    picked = rows.join(spec, ["_o", "_c"]).where(F.col("_inst").isNull() | (F.col("instance_name") == F.col("_inst")))
    counter_rows = picked.groupBy("server_name", "check_date", "name").agg(
        (F.sum("cntr_value") / F.first("_div")).alias("value"))
    hit = rows.where(F.lower(object_suffix("object_name")) == "buffer manager").groupBy("server_name", "check_date").agg(
        F.max(F.when(F.col("_c") == "buffer cache hit ratio", F.col("cntr_value"))).alias("_r"),
        F.max(F.when(F.col("_c") == "buffer cache hit ratio base", F.col("cntr_value"))).alias("_b"))
    hit = hit.where(F.col("_r").isNotNull() & (F.col("_b") > 0)).select(
        "server_name", "check_date", F.lit("BufferCacheHitRatio").alias("name"),
        (F.col("_r") * 100.0 / F.col("_b")).alias("value"))
    snaps = snapshots.dropDuplicates(["server_name", "check_date"])
    flags = snaps.select("server_name", "check_date", F.inline(F.array(
        F.struct(F.lit("process_physical_memory_low").alias("name"),
                 F.col("is_physical_memory_low").cast("int").cast("double").alias("value")),
        F.struct(F.lit("process_virtual_memory_low").alias("name"),
                 F.col("is_virtual_memory_low").cast("int").cast("double").alias("value")))))
    settings = (configs.withColumn("_n", F.lower(F.trim("name")))
                .where(F.col("_n").isin("max server memory (mb)", "min server memory (mb)"))
                .dropDuplicates(["server_name", "check_date", "configuration_id"])
                .select("server_name", "check_date",
                        F.when(F.col("_n") == "max server memory (mb)", "Max_Server_Memory (MB)")
                        .otherwise("Min_Server_Memory (MB)").alias("name"),
                        F.col("value_in_use").cast("double").alias("value")))
    return counter_rows.unionByName(hit).unionByName(flags).unionByName(settings)


def log_usage(counters: DataFrame, vlfs: DataFrame) -> DataFrame:
    """Per database and capture: log size, used and free MB, used %, and segment counts of its
    largest log file (each count the maximum over its log files, taken independently)."""
    rows = trim_names(counters).where(F.lower(F.col("object_name")).endswith(":databases")).dropDuplicates()
    rows = rows.where(F.lower("instance_name") != "_total")
    logs = rows.groupBy("server_name", "check_date", F.lower(F.trim("instance_name")).alias("_db")).agg(
        F.max(F.when(F.col("counter_name") == "Log File(s) Size (KB)", F.col("cntr_value"))).alias("size_kb"),
        F.max(F.when(F.col("counter_name") == "Log File(s) Used Size (KB)", F.col("cntr_value"))).alias("used_kb"))
    logs = logs.where(F.col("size_kb") > 0)
    v = vlfs.groupBy("server_name", "check_date", "database_name").agg(
        F.max("total_vlfs").alias("total_vlfs"), F.max("free_vlfs").alias("free_vlfs"),
        F.max("used_vlfs").alias("used_vlfs")).withColumn("_db", F.lower(F.trim("database_name")))
    j = logs.join(v, ["server_name", "check_date", "_db"])
    size_mb = F.round(F.col("size_kb").cast("decimal(38,6)") / 1024, 2).cast("decimal(18,2)")
    used_mb = F.round(F.col("used_kb").cast("decimal(38,6)") / 1024, 2).cast("decimal(18,2)")
    j = j.withColumn("log_size_mb", size_mb).withColumn("log_used_mb", used_mb)
    return j.select(
        "server_name", "check_date", "database_name", "log_size_mb", "log_used_mb",
        (F.col("log_size_mb") - F.col("log_used_mb")).cast("decimal(18,2)").alias("log_free_mb"),
        ratio(F.col("log_used_mb") * 100, "log_size_mb", 2, 10).alias("log_used_pct"),
        "total_vlfs", "free_vlfs", "used_vlfs")

