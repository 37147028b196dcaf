"""Database files: space, lifetime latency, capture-pair I/O deltas, stall rankings, log segments.

Sizes are 8 KB pages; integer divisions truncate as the landed figures are integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.core import drive_of, idiv, ratio
from ..functions.findings import text, to_findings, union_findings
from .pairs import dedup_for_pairing, latest_capture, pair_captures

FILE_KEY = ["server_name", "check_date", "database_id", "file_id"]
LOG_MAXIMUM_PAGES = 268435456


def _files(file_samples: DataFrame) -> DataFrame:
    return file_samples.dropDuplicates(FILE_KEY)


def _ceil_pct(num, den):
    return F.when(F.col(den) != 0, F.ceil(F.col(num).cast("decimal(38,6)") * 100 / F.col(den))).cast("long")


def file_space(file_samples: DataFrame) -> DataFrame:
    """Per file and capture: total, used and free MB, free %, growth setting and size cap."""
    f = _files(file_samples)
    total = F.when(idiv("size", F.lit(128)) == 0, F.lit(1)).otherwise(idiv("size", F.lit(128)))
    out = f.select(
        "server_name", "check_date", "database_id", "file_id", "database_name", "file_logical_name", "type",
        total.cast("long").alias("total_mb"), idiv("space_used", F.lit(128)).alias("used_mb"),
        F.when(F.col("is_percent_growth"), F.col("growth")).otherwise(idiv(F.col("growth") * 8, F.lit(1024)))
        .alias("growth_value"),
        F.when(F.col("is_percent_growth"), "%").otherwise("MB").alias("growth_unit"),
        F.when(F.col("max_size").isin(-1, LOG_MAXIMUM_PAGES), None).otherwise(idiv("max_size", F.lit(128)))
        .alias("max_size_mb"))
    out = out.withColumn("free_mb", F.col("total_mb") - F.col("used_mb"))
    return out.select(
        "server_name", "check_date", "database_id", "file_id", "database_name", "file_logical_name", "type",
        "total_mb", "used_mb", "free_mb", _ceil_pct("free_mb", "total_mb").alias("free_pct"), "growth_value",
        "growth_unit", "max_size_mb")


def database_space(file_samples: DataFrame) -> DataFrame:
    """Per database and capture: space of all files, data files and log files in one pass.

    A database without both a data and a log file at a capture is dropped. A sum over files any
    of which has an unknown used size is unknown.
    """
    fs = file_space(file_samples)

    def total(c, kind=None):
        sel = F.col(c) if kind is None else F.when(F.col("type") == kind, F.col(c))
        return F.sum(sel)

    def known(c, kind=None):
        n_all = F.count(F.lit(1)) if kind is None else F.count(F.when(F.col("type") == kind, 1))
        n_known = F.count(F.col(c)) if kind is None else F.count(F.when(F.col("type") == kind, F.col(c)))
        return F.when(n_all == n_known, total(c, kind))

    g = fs.groupBy("server_name", "check_date", "database_id").agg(
        F.max("database_name").alias("database_name"),
        F.count(F.when(F.col("type") == 0, 1)).alias("_nd"), F.count(F.when(F.col("type") == 1, 1)).alias("_nl"),
        total("total_mb").alias("total_mb"), known("used_mb").alias("used_mb"), known("free_mb").alias("free_mb"),
        total("total_mb", 0).alias("data_total_mb"), known("used_mb", 0).alias("data_used_mb"),
        known("free_mb", 0).alias("data_free_mb"),
        total("total_mb", 1).alias("log_total_mb"), known("used_mb", 1).alias("log_used_mb"),
        known("free_mb", 1).alias("log_free_mb"))
    g = g.where((F.col("_nd") > 0) & (F.col("_nl") > 0))
    return g.select(
        "server_name", "check_date", "database_id", "database_name", "total_mb", "used_mb", "free_mb",
        "data_total_mb", "data_used_mb", "data_free_mb", "log_total_mb", "log_used_mb", "log_free_mb",
        _ceil_pct("data_free_mb", "data_total_mb").alias("data_free_pct"),
        _ceil_pct("log_free_mb", "log_total_mb").alias("log_free_pct"))


def database_growth_trend(file_samples: DataFrame) -> DataFrame:
    """Per database and UTC day: space at the day's last capture and the change since the
    previous day that has a row."""
    ds = database_space(file_samples).withColumn("day", F.to_date("check_date"))
    last = ds.withColumn("_r", F.row_number().over(
        Window.partitionBy("server_name", "database_id", "day").orderBy(F.desc("check_date")))).where("_r = 1")
    w = Window.partitionBy("server_name", "database_id").orderBy("day")
    return last.select(
        "server_name", "database_id", "day", "database_name", F.col("total_mb").alias("allocated_mb"), "used_mb",
        (F.col("total_mb") - F.lag("total_mb").over(w)).alias("allocated_change_mb"),
        (F.col("used_mb") - F.lag("used_mb").over(w)).alias("used_change_mb"))


def file_latency(file_samples: DataFrame) -> DataFrame:
    """Lifetime mean stall per file with both reads and writes, against advised limits."""
    f = _files(file_samples).where((F.col("num_of_reads") > 0) & (F.col("num_of_writes") > 0))
    gib = float(2 ** 30)
    is_log = F.col("type") == 1
    is_tempdb = F.lower("database_name") == "tempdb"
    read_stall = idiv("io_stall_read_ms", "num_of_reads")
    ranked = f.withColumn("read_stall_ms", read_stall).withColumn("read_rank", F.row_number().over(
        Window.partitionBy("server_name", "check_date").orderBy(F.desc("read_stall_ms"), "database_id", "file_id")))
    return ranked.select(
        "server_name", "check_date", "database_id", "file_id", "database_name",
        drive_of("physical_name").alias("drive"),
        ratio("size_on_disk_bytes", F.lit(gib), 2, 9).alias("size_gb"),
        ratio("bytes_read", F.lit(gib), 1, 23).alias("gb_read"),
        ratio("bytes_written", F.lit(gib), 1, 23).alias("gb_written"),
        "read_stall_ms", idiv("io_stall_write_ms", "num_of_writes").alias("write_stall_ms"),
        F.when(F.col("type") == 0, 30).otherwise(5).cast("int").alias("read_limit_ms"),
        F.when(F.col("type") == 0, 30).otherwise(2).cast("int").alias("write_limit_ms"),
        F.when(is_log | is_tempdb, "N/A").otherwise("PAGEIOLATCH*").alias("read_wait"),
        F.when(is_log, "WRITELOG").when(is_tempdb, "N/A").otherwise("ASYNC_IO_COMPLETION").alias("write_wait"),
        F.col("read_rank").cast("int"))


# ----------------------------------------------------------------------------------------------
# Capture pairs
# ----------------------------------------------------------------------------------------------

#: The size cap that a log file without a limit of its own shows: 2 TB in pages.
UNLIMITED_LOG_PAGES = 268435456
_IO = ["size", "num_of_reads", "io_stall_read_ms", "bytes_read", "num_of_writes", "io_stall_write_ms",
       "bytes_written"]


def file_pairs(file_samples: DataFrame) -> DataFrame:
    """Each file next to itself in the server's previous file capture, with I/O deltas."""
    rows = dedup_for_pairing(
        file_samples.select(*FILE_KEY, "database_name", "type", "physical_name", *_IO), ["database_id", "file_id"])
    p = pair_captures(rows, ["database_id", "file_id"], _IO, carry=["database_name", "type", "physical_name"])
    for c, name in [("num_of_reads", "delta_reads"), ("io_stall_read_ms", "delta_read_stall_ms"),
                    ("bytes_read", "delta_bytes_read"), ("num_of_writes", "delta_writes"),
                    ("io_stall_write_ms", "delta_write_stall_ms"), ("bytes_written", "delta_bytes_written"),
                    ("size", "delta_size")]:
        p = p.withColumn(name, F.col(c) - F.col(f"prev_{c}"))
    return p


def _mean(stall, ops):
    return F.when(F.col(ops) == 0, F.lit(0).cast("long")).otherwise(idiv(stall, ops))


def file_deltas(file_samples: DataFrame, max_minutes: int = 60, keep_path: bool = False) -> DataFrame:
    """I/O between adjacent file captures 1 to `max_minutes` minutes apart; counters that fell
    (a restart) drop the pair."""
    p = file_pairs(file_samples).where(
        F.col("minutes").between(1, max_minutes) & (F.col("delta_reads") >= 0) & (F.col("delta_writes") >= 0))
    cols = [
        "server_name", "check_date", "previous_check_date", "database_id", "file_id", "database_name", "type",
        "secs", (F.col("delta_size") / 128.0).alias("size_growth_mb"), "delta_reads", "delta_read_stall_ms",
        (F.col("delta_bytes_read") / 1048576.0).alias("read_mb"),
        _mean("delta_read_stall_ms", "delta_reads").alias("avg_read_stall_ms"),
        "delta_writes", "delta_write_stall_ms", (F.col("delta_bytes_written") / 1048576.0).alias("write_mb"),
        _mean("delta_write_stall_ms", "delta_writes").alias("avg_write_stall_ms")]
    if keep_path:
        cols.append("physical_name")
    return p.select(*cols)


def file_stall_ranking(file_samples: DataFrame, n: int = 5) -> DataFrame:
    """Per capture pair, the n files with the worst mean read stall and the n worst for writes.

    Ranks are given before files that moved no data are removed, so rank numbers may skip.
    """
    p = file_pairs(file_samples)

    def avg(stall, ops):
        return F.when((F.col(stall) > 0) & (F.col(ops) > 0), idiv(stall, ops)).otherwise(F.lit(0).cast("long"))

    kinds = p.select("server_name", "check_date", "database_id", "file_id", "database_name", F.inline(F.array(
        F.struct(F.lit("read").alias("kind"), avg("delta_read_stall_ms", "delta_reads").alias("avg_stall_ms"),
                 ratio("delta_bytes_read", F.lit(1048576), 1, 18).alias("mb")),
        F.struct(F.lit("write").alias("kind"), avg("delta_write_stall_ms", "delta_writes").alias("avg_stall_ms"),
                 ratio("delta_bytes_written", F.lit(1048576), 1, 18).alias("mb")))))
    ranked = kinds.withColumn("stall_rank", F.row_number().over(
        Window.partitionBy("server_name", "check_date", "kind").orderBy(F.desc("avg_stall_ms"), "database_id", "file_id")))
    return ranked.where((F.col("stall_rank") <= n) & (F.col("mb") != 0)).select(
        "server_name", "check_date", "kind", F.col("stall_rank").cast("int"), "database_id", "file_id",
        "database_name", "avg_stall_ms", "mb")


def file_latency_percentiles(file_samples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Percentiles of per-interval mean read and write stall per server and drive.

    `percentile_approx` keeps a bounded sketch per group (rank error 1/accuracy), so a drive with
    millions of intervals costs the same memory as one with a hundred.
    """
    d = file_deltas(file_samples, keep_path=True).withColumn("drive", drive_of("physical_name"))
    r = F.when(F.col("delta_reads") > 0, F.col("avg_read_stall_ms"))
    w = F.when(F.col("delta_writes") > 0, F.col("avg_write_stall_ms"))
    return d.groupBy("server_name", "drive").agg(
        F.count(r).alias("read_n"),
        F.percentile_approx(r, [0.5, 0.95, 0.99], accuracy).alias("_rp"),
        F.count(w).alias("write_n"),
        F.percentile_approx(w, [0.5, 0.95, 0.99], accuracy).alias("_wp"),
    ).select("server_name", "drive", "read_n",
             *[F.col("_rp")[i].cast("long").alias(f"read_p{p}") for i, p in enumerate((50, 95, 99))],
             "write_n",
             *[F.col("_wp")[i].cast("long").alias(f"write_p{p}") for i, p in enumerate((50, 95, 99))])


def capacity_forecast(file_samples: DataFrame, days: float = 30) -> DataFrame:
    """Each file's used space in `days` days if it goes on growing along its least-squares line, and the days until its size
    cap. Captures that can't tell the used space are left out, and so are files with fewer than two others."""
    f = file_samples.where(F.col("space_used").isNotNull()).dropDuplicates(FILE_KEY)
    used, day = F.col("space_used") / 128.0, F.unix_micros("check_date") / 86_400_000_000.0
    last = F.max_by(F.struct("database_name", used.alias("used_mb"), "max_size"), "check_date")
    lines = f.groupBy("server_name", "database_id", "file_id").agg(
        F.count(F.lit(1)).alias("_n"), F.regr_slope(used, day).alias("growth"), last.alias("_last")).where("_n > 1")
    lines = lines.select("server_name", "database_id", "file_id", "growth", "_last.*").withColumn(
        "limit_mb", F.when(~F.col("max_size").isin(-1, UNLIMITED_LOG_PAGES), F.col("max_size") / 128.0))
    left = F.col("limit_mb") - F.col("used_mb")
    return lines.select(
        "server_name", "database_id", "file_id", "database_name", "used_mb", F.col("growth").alias("growth_mb_per_day"),
        F.greatest(F.lit(0.0), F.col("used_mb") + F.col("growth") * days).alias("projected_mb"), "limit_mb",
        F.when(left <= 0, F.lit(0.0)).when(F.col("growth") >= 0.001, left / F.col("growth")).alias("days_to_limit"))


def vlf_counts(log_segments: DataFrame) -> DataFrame:
    """Virtual log segments per log file and capture: reusable, in use and total."""
    return log_segments.groupBy("server_name", "check_date", "database_name", "file_id").agg(
        F.count(F.when(F.col("status") == 0, 1)).alias("free_vlfs"),
        F.count(F.when(F.col("status") != 0, 1)).alias("used_vlfs"),
        F.count(F.lit(1)).alias("total_vlfs"))


# ----------------------------------------------------------------------------------------------
# Findings
# ----------------------------------------------------------------------------------------------

def slow_file_findings(file_samples: DataFrame, wait_findings: DataFrame, ms: int = 100, n: int = 10) -> DataFrame:
    """Slow data reads (check 11) and log writes (check 12), only where the same sample's
    dominant waits show the matching wait."""
    return slow_delta_findings(file_pairs(file_samples), wait_findings, ms, n)


def slow_delta_findings(p: DataFrame, wait_findings: DataFrame, ms: int = 100, n: int = 10) -> DataFrame:
    """The slow-file rules over file deltas, one row per file and capture."""
    dominant = wait_findings.where(F.col("check_id") == 6).groupBy("server_name", "check_date").agg(
        F.max(F.col("subject").startswith("PAGEIOLATCH").cast("int")).alias("_io"),
        F.max(F.col("subject").startswith("WRITELOG").cast("int")).alias("_log"))
    p = p.join(dominant, ["server_name", "check_date"])
    out = []
    for check, kind, flag, ops, stall, title in [
            (11, 0, "_io", "delta_reads", "delta_read_stall_ms", "Slow data file reads"),
            (12, 1, "_log", "delta_writes", "delta_write_stall_ms", "Slow log file writes")]:
        mean = idiv(stall, ops)
        cand = p.where((F.col(flag) == 1) & (F.col("type") == kind) & (F.col(ops) > 0) & (F.col(stall) > 1000)
                       & (mean >= ms)).withColumn("_mean", mean)
        cand = cand.withColumn("_r", F.row_number().over(
            Window.partitionBy("server_name", "check_date").orderBy(F.desc("_mean"), "database_id", "file_id")))
        cand = cand.where(F.col("_r") <= n)
        out.append(to_findings(cand, check, 50, "Storage Performance", title, database=F.col("database_name"),
                               subject=F.col("physical_name"), details_int=F.col("_mean"),
                               details=text("Mean stall ", F.col("_mean"), " ms over ", F.col(ops), " operations")))
    return union_findings(out)


def storage_health(file_samples: DataFrame) -> DataFrame:
    """Drives with slow lifetime reads (check 36) or writes (check 37) at the latest capture."""
    f = latest_capture(file_samples, ["database_id", "file_id"]).withColumn("drive", drive_of("physical_name"))
    out = []
    for check, ops, stall, limit, title in [
            (36, "num_of_reads", "io_stall_read_ms", 200, "Slow reads on a drive"),
            (37, "num_of_writes", "io_stall_write_ms", 100, "Slow writes on a drive")]:
        slow = f.where((F.col(ops) > 100000) & (F.col(stall) > (F.col(ops) + 1) * limit))
        g = slow.groupBy("server_name", "check_date", "drive").agg(
            F.max(idiv(stall, F.col(ops) + 1)).alias("_worst"))
        out.append(to_findings(g, check, 150, "Storage Performance", title, subject=F.col("drive"),
                               details_int=F.col("_worst"),
                               details=text("Worst file on ", F.col("drive"), " averages ", F.col("_worst"), " ms")))
    return union_findings(out)


def tempdb_layout(file_samples: DataFrame) -> DataFrame:
    """The temp database's data files at the latest capture: one file (40), over 16 (175),
    sizes more than 1 GB apart (183)."""
    f = latest_capture(file_samples, ["database_id", "file_id"]).where(
        (F.col("database_id") == 2) & (F.col("type") == 0))
    g = f.groupBy("server_name", "check_date").agg(
        F.count(F.lit(1)).alias("_n"), F.max("size").alias("_max"), F.min("size").alias("_min"),
        F.first("database_name").alias("_db"))
    spread = F.col("_max") - F.col("_min")
    return union_findings([
        to_findings(g.where(F.col("_n") == 1), 40, 170, "Performance", "The temp database has one data file",
                    database=F.col("_db"), details_int=F.col("_n"), details=text(F.col("_n"), " data file")),
        to_findings(g.where(F.col("_n") > 16), 175, 170, "Performance", "The temp database has over 16 data files",
                    database=F.col("_db"), details_int=F.col("_n"), details=text(F.col("_n"), " data files")),
        to_findings(g.where(spread > 131072), 183, 170, "Performance", "The temp database's data files are unbalanced",
                    database=F.col("_db"), details_int=idiv(spread, F.lit(128)),
                    details=text("Largest and smallest differ by ", idiv(spread, F.lit(128)), " MB")),
    ])
