"""Histories of single databases: how long findings stay open, and what a loss would cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .audit import DATABASE_OPTION_CHECKS, option_differs
from .pairs import latest_capture

MINUTE_US = 60_000_000


def _state_rules() -> list[tuple]:
    """(condition, check id, priority) of each finding that a database's state alone decides."""
    user_database = F.col("database_id") > 4
    return [
        (F.col("is_auto_close_on"), 12, 10),
        (F.col("is_auto_shrink_on"), 13, 10),
        ((F.col("page_verify_option") < 2) & (F.lower("name") != "tempdb"), 14, 50),
        (~F.col("is_auto_create_stats_on"), 15, 110),
        (~F.col("is_auto_update_stats_on"), 16, 110),
        (F.col("state") > 1, 102, 20),
        *[(user_database & option_differs(option), check_id, 210) for check_id, option in DATABASE_OPTION_CHECKS],
    ]


def finding_lifecycle(database_states: DataFrame) -> DataFrame:
    """When each database finding was opened, last seen and resolved, over all state captures.

    A finding stays open as long as it holds at every capture of its server. One that comes back later, or whose
    database was missing from a capture, is opened anew. Each finding is compared with its own previous capture, so no
    task holds more than the history of one check of one database.
    """
    rows = database_states.dropDuplicates(["server_name", "check_date", "database_id"])
    hits = F.array_compact(F.array(*[F.when(holds, F.struct(F.lit(check_id).alias("check_id"), F.lit(priority).alias("priority")))
                                     for holds, check_id, priority in _state_rules()]))
    of_server = Window.partitionBy("server_name").orderBy("check_date")
    captures = database_states.select("server_name", "check_date").distinct().select(
        "*", F.lag("check_date").over(of_server).alias("_before"), F.lead("check_date").over(of_server).alias("_after"))
    finding = ["server_name", "database_id", "check_id"]
    history = Window.partitionBy(*finding).orderBy("check_date")
    opened = ~F.coalesce(F.lag("check_date").over(history) == F.col("_before"), F.lit(False))
    seen = (rows.select("server_name", "check_date", "database_id", "name", F.inline(hits)).join(captures, ["server_name", "check_date"])
            .withColumn("_opened", opened.cast("int")).withColumn("_spell", F.sum("_opened").over(history)))
    return seen.groupBy(*finding, "_spell").agg(
        F.min("check_date").alias("opened_at"), F.min("priority").alias("priority"), F.max_by("name", "check_date").alias("database_name"),
        F.max("check_date").alias("last_seen"), F.count(F.lit(1)).alias("captures"),
        F.max_by("_after", "check_date").alias("resolved_at")).drop("_spell")


def recovery_exposure(database_states: DataFrame, backups: DataFrame) -> DataFrame:
    """Per database, the time since its last backup, the longest time it ever went without one, and what a restore would read:
    the latest full backup and the log backups after it.

    Times count up to the server's latest backup extract, as later backups aren't known yet. Each backup counts once, as its
    latest extract shows it.
    """
    dbs = latest_capture(database_states, ["database_id"]).where(
        (F.lower("name") != "tempdb") & F.col("source_database_id").isNull())
    now = backups.groupBy("server_name").agg(F.max("check_date").alias("_now"))
    latest = F.max(F.struct("check_date", F.lower("database_name").alias("_db"), "type", "backup_finish_date", "is_copy_only",
                            "compressed_backup_size")).alias("_b")
    sets = (backups.where(F.col("type").isin("D", "L")).groupBy("server_name", "backup_set_id").agg(latest)
            .select("server_name", "backup_set_id", "_b._db", "_b.type", "_b.is_copy_only", F.col("_b.compressed_backup_size").alias("_bytes"),
                    F.unix_micros("_b.backup_finish_date").alias("_at"))
            .join(now.withColumn("_now", F.unix_micros("_now")), "server_name").where(F.col("_at") <= F.col("_now")))
    database = ["server_name", "_db"]
    gap = F.coalesce(F.lead("_at").over(Window.partitionBy(*database).orderBy("_at", "backup_set_id")), "_now") - F.col("_at")
    full = F.max(F.when(F.col("type") == "D", F.struct("_at", "backup_set_id", "_bytes"))).over(Window.partitionBy(*database))
    later_log = (F.col("type") == "L") & ~F.col("is_copy_only") & (F.col("_at") > F.col("_full._at"))
    exposure = sets.withColumn("_gap", gap).withColumn("_full", full).groupBy(*database).agg(
        F.count(F.lit(1)).alias("backups"), F.min(F.col("_now") - F.col("_at")).alias("_risk"),
        F.max(F.struct("_gap", (-F.col("_at")).alias("_start"))).alias("_worst"), F.first("_full").alias("_full"),
        F.count(F.when(later_log, 1)).alias("_logs"), F.sum(F.when(later_log, F.col("_bytes"))).alias("_log_bytes"))
    minutes = lambda c: F.floor(F.col(c) / MINUTE_US)
    restorable = F.col("_full").isNotNull()
    return dbs.withColumn("_db", F.lower("name")).join(exposure, database, "left").select(
        "server_name", "database_id", F.col("name").alias("database_name"), F.coalesce("backups", F.lit(0)).alias("backups"),
        minutes("_risk").alias("at_risk_minutes"), minutes("_worst._gap").alias("worst_gap_minutes"),
        F.timestamp_micros(-F.col("_worst._start")).alias("worst_gap_start"),
        F.when(restorable, F.col("_logs") + 1).alias("restore_files"),
        F.when(restorable, F.col("_full._bytes") + F.coalesce("_log_bytes", F.lit(0))).alias("restore_bytes"))
