"""Sessions and requests at each capture: connections, blocking chains and sampled session and
maintenance findings."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.findings import rule_findings, text, to_findings, union_findings
from .pairs import adjacent_captures, earliest_extract
from .workload import database_names


def connection_counts(requests: DataFrame, database_states: DataFrame) -> DataFrame:
    """Connections per database and login at each capture, with the database's latest name."""
    rows = requests.where(F.col("database_id") > 0).dropDuplicates()
    g = rows.groupBy("server_name", "check_date", "database_id", "login_name").agg(
        F.count(F.lit(1)).alias("connections"))
    return g.join(database_names(database_states), ["server_name", "database_id"], "left").select(
        "server_name", "check_date", "database_id", "database_name", "login_name", "connections")


CHAIN_SCHEMA = T.StructType([
    T.StructField("server_name", T.StringType()), T.StructField("check_date", T.TimestampType()),
    T.StructField("session_id", T.IntegerType()), T.StructField("head_session_id", T.IntegerType()),
    T.StructField("depth", T.IntegerType()), T.StructField("in_cycle", T.BooleanType()),
])


def _walk_chains(pdf: pd.DataFrame) -> pd.DataFrame:
    """Follow blockers within one capture (at most one row per session)."""
    blocker = dict(zip(pdf["session_id"].astype(int), pdf["blocker"].astype(int)))
    out = []
    for s in blocker:
        visited = {s}
        cur, depth, cycle = blocker[s], 1, False
        while cur in blocker:
            if cur in visited:
                cycle = True
                break
            visited.add(cur)
            cur, depth = blocker[cur], depth + 1
        out.append((s, None if cycle else cur, None if cycle else depth, cycle))
    res = pd.DataFrame(out, columns=["session_id", "head_session_id", "depth", "in_cycle"])
    res.insert(0, "check_date", pdf["check_date"].iloc[0])
    res.insert(0, "server_name", pdf["server_name"].iloc[0])
    return res.astype({"session_id": "int32", "head_session_id": "Int32", "depth": "Int32", "in_cycle": "bool"})


def head_blocker_chains(requests: DataFrame) -> DataFrame:
    """Each blocked session's head blocker, chain depth, and whether the chain loops.

    The edges (session -> blocker) are reduced with Spark first; only blocked sessions of one
    capture, bounded by the server's connection limit, reach one pandas group for the walk.
    """
    edges = (requests.select("server_name", "check_date", "session_id", "blocking_session_id").dropDuplicates()
             .groupBy("server_name", "check_date", "session_id").agg(F.min("blocking_session_id").alias("blocker"))
             .where(F.col("blocker").isNotNull() & (F.col("blocker") != 0) & (F.col("blocker") != F.col("session_id"))))
    return edges.groupBy("server_name", "check_date").applyInPandas(_walk_chains, CHAIN_SCHEMA)


def blocking_culprits(requests: DataFrame) -> DataFrame:
    """The logins and programs that head blocking chains: at how many captures, how many sessions they blocked, how deep and for
    how long, and at how many captures a head was idle. Chains that loop have no head and are left out."""
    session = ["server_name", "check_date", "session_id"]
    who = requests.groupBy(*session).agg(
        F.min("login_name").alias("login_name"), F.min("program_name").alias("program_name"),
        F.max("wait_duration_ms").alias("waited_ms"), F.max((F.col("status") == "sleeping").cast("int")).alias("idle"))
    blocked = head_blocker_chains(requests).where(~F.col("in_cycle"))
    heads = who.select("server_name", "check_date", F.col("session_id").alias("head_session_id"), "login_name", "program_name", "idle")
    rows = (blocked.join(who.select(*session, "waited_ms"), session, "left")
            .join(heads, ["server_name", "check_date", "head_session_id"], "left"))
    return rows.groupBy("server_name", "login_name", "program_name").agg(
        F.count_distinct("check_date").alias("captures"), F.count(F.lit(1)).alias("blocked"), F.max("depth").alias("max_depth"),
        F.max("waited_ms").alias("longest_wait_ms"), F.count_distinct(F.when(F.col("idle") == 1, F.col("check_date"))).alias("idle_captures"))


def _with_db_name(df: DataFrame, database_states: DataFrame | None) -> DataFrame:
    if database_states is None:
        return df.withColumn("database_name", F.lit(None).cast("string"))
    return df.join(database_names(database_states), ["server_name", "database_id"], "left")


def _sampled_captures(requests: DataFrame) -> DataFrame:
    """Rows of captures that follow an earlier capture of the same server (a sample exists)."""
    caps = adjacent_captures(requests).where(F.col("previous_check_date").isNotNull())
    return requests.dropDuplicates().join(caps.select("server_name", "check_date"), ["server_name", "check_date"])


def session_problems(requests: DataFrame, snapshots: DataFrame, database_states: DataFrame | None = None) -> DataFrame:
    """Lock blockers (5), sleeping sessions holding transactions (8), implicit transactions (37)
    and rollbacks (9)."""
    rows = _with_db_name(_sampled_captures(requests), database_states)
    cloud = (snapshots.groupBy("server_name").agg(F.max_by("engine_edition", "check_date").alias("_ed"))
             .where(F.col("_ed") == 5).select("server_name"))
    rows = rows.join(cloud.withColumn("_cloud", F.lit(True)), "server_name", "left")
    blocked = (F.col("wait_type").startswith("LCK") & (F.col("wait_duration_ms") > 30000) & F.col("blocking_session_id").isNotNull()
               & F.col("_cloud").isNull())
    sleeping = ((F.col("status") == "sleeping")
                & (F.col("last_request_end_time") < F.col("check_date") - F.expr("INTERVAL 10 SECONDS"))
                & (F.col("open_transaction_count") > 0) & F.col("holds_workspace_lock") & (F.col("lock_count") > 1))
    of_session = dict(database=F.col("database_name"), subject=F.col("session_id").cast("string"))
    return rule_findings(rows, [
        (blocked, 5, 1, "Blocking", "Session blocking others on locks",
         dict(database=F.col("database_name"), subject=F.col("blocking_session_id").cast("string"), details_int=F.col("wait_duration_ms"),
              details=text("Session ", F.col("session_id"), " waited ", F.col("wait_duration_ms"), " ms on ", F.col("wait_type")))),
        (sleeping, 8, 50, "Blocking", "Sleeping session holds an open transaction",
         dict(**of_session, details=text("Idle since ", F.col("last_request_end_time"), " with ", F.col("open_transaction_count"),
                                         " open transaction(s)"))),
        (F.col("transaction_name") == "implicit_transaction", 37, 50, "Query Problems", "Implicit transaction is open",
         dict(**of_session, details=text("Login ", F.col("login_name"), " from ", F.col("program_name")))),
        (F.col("status") == "rollback", 9, 1, "Query Problems", "Transaction is rolling back",
         dict(**of_session, details=text("Rollback ", F.coalesce(F.col("percent_complete"), F.lit(0)), "% complete"))),
    ]).distinct()


def maintenance_activity(requests: DataFrame, file_samples: DataFrame, backups: DataFrame,
                         database_states: DataFrame | None = None) -> DataFrame:
    """Backups (1), consistency checks (2), restores (3) and file growth (4) running during a sample."""
    rows = _with_db_name(_sampled_captures(requests), database_states)
    cmd = F.upper(F.coalesce(F.col("command"), F.lit("")))
    size_gb = (file_samples.dropDuplicates(["server_name", "check_date", "database_id", "file_id"])
               .groupBy("server_name", "check_date", "database_id")
               .agg((F.sum("size") / 131072.0).alias("_db_gb")))
    full = (earliest_extract(backups, ["server_name", "backup_set_id"]).where(F.col("type") == "D")
            .withColumn("_min", (F.unix_seconds("backup_finish_date") - F.unix_seconds("backup_start_date")) / 60.0))
    running_backups = rows.where(cmd.startswith("BACKUP") & F.col("holds_workspace_lock")
                                 & (F.col("start_time") <= F.col("check_date") - F.expr("INTERVAL 5 MINUTES")))
    hist = (running_backups.select("server_name", "check_date", "database_name").distinct()
            .withColumn("_db", F.lower("database_name"))
            .join(full.select("server_name", F.lower("database_name").alias("_db"), "backup_finish_date", "_min"),
                  ["server_name", "_db"])
            .where((F.col("backup_finish_date") >= F.col("check_date") - F.expr("INTERVAL 60 DAYS"))
                   & (F.col("backup_finish_date") <= F.col("check_date")) & (F.col("_min") > 1))
            .groupBy("server_name", "check_date", "database_name").agg(F.avg("_min").alias("_avg_min")))
    b = (running_backups.join(size_gb, ["server_name", "check_date", "database_id"], "left")
         .join(hist, ["server_name", "check_date", "database_name"], "left"))
    f1 = to_findings(b, 1, 1, "Maintenance", "Backup running", database=F.col("database_name"),
                     subject=F.col("session_id").cast("string"),
                     details_int=F.round(F.col("_db_gb")).cast("long"),
                     details=text("Running since ", F.col("start_time"), "; database ", F.round("_db_gb", 1),
                                  " GB; recent full backups took ", F.round("_avg_min", 1), " min on average"))
    of_session = dict(database=F.col("database_name"), subject=F.col("session_id").cast("string"))
    program = F.lower(F.coalesce(F.col("program_name"), F.lit("")))
    others = rule_findings(rows, [
        (cmd.startswith("DBCC") & F.col("holds_workspace_lock"), 2, 1, "Maintenance", "Consistency check running",
         dict(**of_session, details=text("Running since ", F.col("start_time")))),
        (cmd.startswith("RESTORE") & F.col("holds_workspace_lock")
         & ~program.contains("log shipping") & ~program.contains("logshipping"), 3, 1, "Maintenance", "Restore running",
         dict(**of_session, details=text(F.coalesce(F.col("percent_complete"), F.lit(0)), "% complete"))),
        (F.col("wait_type") == "PREEMPTIVE_OS_WRITEFILEGATHER", 4, 1, "Maintenance", "File growth in progress",
         dict(**of_session, details_int=F.col("wait_duration_ms"), details=text("Zeroing a file for ", F.col("wait_duration_ms"), " ms"))),
    ])
    return union_findings([f1, others])
