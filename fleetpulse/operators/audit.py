"""Point-in-time audit rules over each server's latest captures.

Every rule family reads the latest capture of its inputs per server (`latest_capture`, a
one-row-per-server aggregate joined back), evaluates its simple rules as column predicates in one
pass over that input, and returns finding rows. An input that was not supplied (None) skips the
rules that need it; an empty input is evaluated (absence can itself be a finding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import lookups
from ..functions.core import drive_of, idiv, minutes_crossed
from ..functions.findings import rule_findings, text, to_findings, union_findings
from .pairs import earliest_extract, latest_capture
from .waits import significant_waits, wait_observation_period

SYSTEM_DATABASE_IDS = (1, 2, 3, 4)


def _days_since(c: str | Column, now: str = "check_date") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.datediff(F.to_date(F.col(now)), F.to_date(c)).cast("long")


def _latest_states(database_states: DataFrame) -> DataFrame:
    return latest_capture(database_states, ["database_id"])


def _is_tempdb(name: str = "name") -> Column:
    return F.lower(F.col(name)) == "tempdb"


# ----------------------------------------------------------------------------------------------
# Backups and consistency checks
# ----------------------------------------------------------------------------------------------

def _backup_stats(dbs: DataFrame, backups: DataFrame) -> DataFrame:
    """Latest full and log backup per database, pre-aggregated before joining the databases."""
    b = (earliest_extract(backups, ["server_name", "backup_set_id"])
         .groupBy("server_name", F.lower("database_name").alias("_db")).agg(
             F.max(F.when(F.col("type") == "D", F.col("backup_finish_date"))).alias("_last_full"),
             F.max(F.when(F.col("type") == "L", F.col("backup_finish_date"))).alias("_last_log")))
    return dbs.withColumn("_db", F.lower("name")).join(b, ["server_name", "_db"], "left")


def backup_freshness(database_states: DataFrame, backups: DataFrame, file_samples: DataFrame | None = None) -> DataFrame:
    """Missing or stale full (1) and log (2) backups, long-restoring standbys (111) and stale
    consistency checks (68)."""
    dbs = _latest_states(database_states)
    live = (~F.col("state").isin(1, 6, 10)) & ~F.coalesce(F.col("is_in_standby"), F.lit(False)) \
        & F.col("source_database_id").isNull()
    week_ago = F.col("check_date") - F.expr("INTERVAL 7 DAYS")
    j = _backup_stats(dbs, backups)
    # "No backup finished after the cut-off" is the newest finish time being at or before it.
    no_full = F.col("_last_full").isNull() | (F.col("_last_full") <= week_ago)
    no_log = F.col("_last_log").isNull() | (F.col("_last_log") <= week_ago)
    f1 = to_findings(j.where(live & ~_is_tempdb() & (F.col("database_id") != 2) & no_full), 1, 1, "Backup",
                     "No recent full backup", database=F.col("name"),
                     details_int=_days_since("_last_full"),
                     details=F.when(F.col("_last_full").isNull(), F.lit("Never backed up"))
                     .otherwise(text("Last full backup finished ", F.col("_last_full"))))
    log_dbs = j.where(live & F.col("recovery_model").isin(1, 2) & ~F.col("database_id").isin(2, 3) & no_log)
    if file_samples is not None:
        fs = file_samples.where(F.col("type") == 1).dropDuplicates(["server_name", "check_date", "database_id", "file_id"])
        now = dbs.select("server_name", F.col("check_date").alias("_now")).distinct()
        before = fs.join(now, "server_name").where(F.col("check_date") <= F.col("_now"))
        cap = before.groupBy("server_name").agg(F.max("check_date").alias("_fcap"))
        logs = (before.join(cap, "server_name").where(F.col("check_date") == F.col("_fcap"))
                .groupBy("server_name", "database_id").agg(F.sum(idiv("size", F.lit(128))).alias("_log_mb")))
        log_dbs = log_dbs.join(logs, ["server_name", "database_id"], "left")
    else:
        log_dbs = log_dbs.withColumn("_log_mb", F.lit(None).cast("long"))
    f2 = to_findings(log_dbs, 2, 1, "Backup", "Full recovery model without recent log backups",
                     database=F.col("name"), details_int=F.col("_log_mb"),
                     details=text("Log backups: last finished ", F.coalesce(F.col("_last_log").cast("string"),
                                                                               F.lit("never")),
                                  "; log files ", F.col("_log_mb"), " MB"))
    restoring = dbs.where(((F.col("state") == 1) | ((F.col("state") == 0) & F.col("is_in_standby")))
                          & F.col("mirroring_role").isNull())
    f111 = to_findings(restoring, 111, 50, "Reliability", "Database restoring or in standby without recent restores",
                       database=F.col("name"), details=text("State ", F.col("state")))
    never = F.to_date("last_good_check_date") == F.lit("1900-01-01").cast("date")
    two_weeks = F.col("check_date") - F.expr("INTERVAL 14 DAYS")
    stale = dbs.where(~_is_tempdb() & ~F.coalesce(F.col("is_read_only"), F.lit(False))
                      & (F.col("create_date") < two_weeks) & (F.col("last_good_check_date") < two_weeks))
    f68 = to_findings(stale, 68, 1, "Reliability", "No recent consistency check", database=F.col("name"),
                      details_int=F.when(~never, _days_since("last_good_check_date")),
                      details=F.when(never, F.lit("Never checked"))
                      .otherwise(text("Last good check ", F.col("last_good_check_date"))))
    return union_findings([f1, f2, f111, f68])


def backup_practices(backups: DataFrame, file_samples: DataFrame | None = None, configs: DataFrame | None = None,
                     database_states: DataFrame | None = None) -> DataFrame:
    """Backups on the same drive as database files (93), history kept too long (3) or too short
    (186), suspiciously fast huge backups (178), and uncompressed backups with compression off (116)."""
    b = earliest_extract(backups, ["server_name", "backup_set_id"])
    now = b.groupBy("server_name").agg(F.max("check_date").alias("check_date"))
    b = b.drop("check_date").join(now, "server_name")
    recent = b.where(F.col("backup_finish_date") >= F.col("check_date") - F.expr("INTERVAL 14 DAYS"))
    parts = []
    if file_samples is not None:
        prefixes = (latest_capture(file_samples, ["database_id", "file_id"])
                    .select("server_name", F.upper(F.substring("physical_name", 1, 3)).alias("_p")).distinct())
        same = (recent.withColumn("_p", F.upper(F.substring("physical_device_name", 1, 3)))
                .where(F.col("_p") != "HTT").join(prefixes, ["server_name", "_p"], "left_semi"))
        if database_states is not None:
            restored = _latest_states(database_states).where(
                F.col("create_date") >= F.col("check_date") - F.expr("INTERVAL 14 DAYS")) \
                .select("server_name", F.lower("name").alias("_db"))
            same = same.withColumn("_db", F.lower("database_name")).join(restored, ["server_name", "_db"], "left_anti")
        g = same.groupBy("server_name", "check_date", "_p").agg(F.count(F.lit(1)).alias("_n"))
        parts.append(to_findings(g, 93, 1, "Backup", "Backups on the same drive as database files",
                                 subject=F.col("_p"), details_int=F.col("_n"),
                                 details=text(F.col("_n"), " backups in 14 days written to ", F.col("_p"))))
    oldest = b.groupBy("server_name", "check_date").agg(F.min("backup_start_date").alias("_oldest"))
    parts.append(to_findings(oldest.where(F.col("_oldest") < F.col("check_date") - F.expr("INTERVAL 60 DAYS")),
                             3, 200, "Backup", "Backup history is kept for a long time",
                             details_int=_days_since("_oldest"), details=text("Oldest record ", F.col("_oldest"))))
    parts.append(to_findings(oldest.where(F.col("_oldest") > F.col("check_date") - F.expr("INTERVAL 2 DAYS")),
                             186, 200, "Backup", "Backup history is very short",
                             details_int=_days_since("_oldest"), details=text("Oldest record ", F.col("_oldest"))))
    secs = F.unix_seconds("backup_finish_date") - F.unix_seconds("backup_start_date")
    fast = recent.where((F.col("type") == "D") & (F.col("backup_size") >= 50000000000) & (secs <= 60)) \
        .groupBy("server_name", "check_date").agg(F.count(F.lit(1)).alias("_n"))
    parts.append(to_findings(fast, 178, 200, "Backup", "Huge full backups finish too quickly to be real",
                             details_int=F.col("_n"), details=text(F.col("_n"), " full backups over 50 GB in 60 s")))
    if configs is not None:
        off = latest_capture(configs, ["configuration_id"]).where(
            (F.col("configuration_id") == 1579) & (F.col("value_in_use") == 0)).select("server_name").distinct()
        raw = recent.where((F.col("type") == "D") & (F.col("backup_size") == F.col("compressed_backup_size"))) \
            .join(off, "server_name", "left_semi").groupBy("server_name", "check_date").agg(F.count(F.lit(1)).alias("_n"))
        parts.append(to_findings(raw, 116, 200, "Backup", "Backups are not compressed", details_int=F.col("_n"),
                                 details=text(F.col("_n"), " uncompressed full backups with compression off")))
    return union_findings(parts)


# ----------------------------------------------------------------------------------------------
# Database options
# ----------------------------------------------------------------------------------------------

# Databases that keep query store off by design.
QUERY_STORE_EXEMPT = ["master", "model", "msdb", "tempdb", "DWConfiguration", "DWDiagnostics", "DWQueue",
                      "ReportServer", "ReportServerTempDB"]


def database_settings(database_states: DataFrame) -> DataFrame:
    """Risky database options and states, all rules in one pass over the latest state rows."""
    dbs = _latest_states(database_states)
    tempdb_coll = dbs.where(_is_tempdb()).select("server_name", F.col("collation_name").alias("_tempdb_coll"))
    dbs = dbs.join(tempdb_coll, "server_name", "left")

    def on(c):
        return F.coalesce(F.col(c), F.lit(False))

    rules = [
        (12, 10, "Performance", "Auto-close is on", on("is_auto_close_on")),
        (13, 10, "Performance", "Auto-shrink is on", on("is_auto_shrink_on")),
        (14, 50, "Reliability", "Page verification is not checksum", (F.col("page_verify_option") < 2) & ~_is_tempdb()),
        (15, 110, "Performance", "Auto-create statistics is off", ~F.col("is_auto_create_stats_on")),
        (16, 110, "Performance", "Auto-update statistics is off", ~F.col("is_auto_update_stats_on")),
        (17, 150, "Performance", "Asynchronous statistics update is on", on("is_auto_update_stats_async_on")),
        (20, 200, "Informational", "Date correlation optimization is on", on("is_date_correlation_on")),
        (21, 200, "Informational", "Database is encrypted", on("is_encrypted")),
        (62, 200, "Performance", "Old compatibility level", F.col("compatibility_level") <= 90),
        (102, 20, "Reliability", "Database is not online", F.col("state") > 1),
        (112, 100, "Performance", "Change tracking is on", on("is_change_tracking_on")),
        (163, 200, "Performance", "Query store is off",
         (F.col("is_query_store_on") == F.lit(False)) & ~F.col("name").isin(QUERY_STORE_EXEMPT)),
        (76, 200, "Informational", "Collation differs from the temp database",
         (F.col("collation_name") != F.col("_tempdb_coll")) & ~F.lower("name").isin("master", "model", "msdb")
         & ~F.col("name").startswith("ReportServer")),
        (77, 50, "Informational", "Database snapshot", F.col("source_database_id").isNotNull()),
    ]
    return _rule_scan(dbs, rules, database=F.col("name"))


def _rule_scan(df: DataFrame, rules, database=None, subject=None, details=None, details_int=None) -> DataFrame:
    """Evaluate many simple rules in one pass: an array of the rules that hold per row, inlined."""
    hits = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.struct(
        F.lit(cid).alias("cid"), F.lit(prio).alias("prio"), F.lit(group).alias("grp"), F.lit(title).alias("ttl")))
        for cid, prio, group, title, cond in rules]), lambda x: x.isNotNull())
    exploded = df.withColumn("_hit", F.explode(hits))
    return to_findings(exploded, F.col("_hit.cid"), F.col("_hit.prio"), F.col("_hit.grp"), F.col("_hit.ttl"),
                       database=database, subject=subject, details=details, details_int=details_int)


# Database options with a default of zero/false; (check id, column).
DATABASE_OPTION_CHECKS = [
    (132, "snapshot_isolation_state"), (133, "is_read_committed_snapshot_on"), (137, "is_trustworthy_on"),
    (138, "is_parameterization_forced"), (140, "is_cdc_enabled"), (142, "target_recovery_time_in_seconds"),
    (143, "delayed_durability"),
]


def option_differs(option: str) -> Column:
    """Whether a database option differs from its default; null counts as differing."""
    value = F.col(option)
    if option == "target_recovery_time_in_seconds":
        return value.isNull() | ~value.isin(0, 60)
    return value.isNull() | (value.cast("long") != 0)


def database_config_drift(database_states: DataFrame) -> DataFrame:
    """User-database options that differ from their defaults (null counts as differing)."""
    dbs = _latest_states(database_states).where(F.col("database_id") > 4)
    items = []
    for cid, c in DATABASE_OPTION_CHECKS:
        items.append(F.when(option_differs(c), F.struct(
            F.lit(cid).alias("cid"), F.lit(c).alias("col"), F.coalesce(F.col(c).cast("string"), F.lit("null")).alias("val"))))
    ex = dbs.withColumn("_o", F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())))
    return to_findings(ex, F.col("_o.cid"), 210, "Non-Default Database Config", "Database option differs from default",
                       database=F.col("name"), subject=F.col("_o.col"), details=F.col("_o.val"))


# ----------------------------------------------------------------------------------------------
# Server settings
# ----------------------------------------------------------------------------------------------

# Default values of server settings, with the check id each reports under (75 settings).
SETTING_DEFAULTS = [
    ("access check cache bucket count", 0, 1001), ("access check cache quota", 0, 1002),
    ("Ad Hoc Distributed Queries", 0, 1003), ("affinity I/O mask", 0, 1004), ("affinity mask", 0, 1005),
    ("affinity64 mask", 0, 1066), ("affinity64 I/O mask", 0, 1067), ("Agent XPs", 0, 1071),
    ("allow updates", 0, 1007), ("awe enabled", 0, 1008), ("backup checksum default", 0, 1070),
    ("backup compression default", 0, 1073), ("blocked process threshold", 0, 1009),
    ("blocked process threshold (s)", 0, 1009), ("c2 audit mode", 0, 1010), ("clr enabled", 0, 1011),
    ("common criteria compliance enabled", 0, 1074), ("contained database authentication", 0, 1068),
    ("cost threshold for parallelism", 5, 1012), ("cross db ownership chaining", 0, 1013),
    ("cursor threshold", -1, 1014), ("Database Mail XPs", 0, 1072), ("default full-text language", 1033, 1016),
    ("default language", 0, 1017), ("default trace enabled", 1, 1018), ("disallow results from triggers", 0, 1019),
    ("EKM provider enabled", 0, 1075), ("filestream access level", 0, 1076), ("fill factor (%)", 0, 1020),
    ("ft crawl bandwidth (max)", 100, 1021), ("ft crawl bandwidth (min)", 0, 1022),
    ("ft notify bandwidth (max)", 100, 1023), ("ft notify bandwidth (min)", 0, 1024),
    ("index create memory (KB)", 0, 1025), ("in-doubt xact resolution", 0, 1026), ("lightweight pooling", 0, 1027),
    ("locks", 0, 1028), ("max degree of parallelism", 0, 1029), ("max full-text crawl range", 4, 1030),
    ("max server memory (MB)", 2147483647, 1031), ("max text repl size (B)", 65536, 1032),
    ("max worker threads", 0, 1033), ("media retention", 0, 1034), ("min memory per query (KB)", 1024, 1035),
    ("min server memory (MB)", 0, 1036), ("nested triggers", 1, 1037), ("network packet size (B)", 4096, 1038),
    ("Ole Automation Procedures", 0, 1039), ("open objects", 0, 1040), ("optimize for ad hoc workloads", 0, 1041),
    ("PH timeout (s)", 60, 1042), ("precompute rank", 0, 1043), ("priority boost", 0, 1044),
    ("query governor cost limit", 0, 1045), ("query wait (s)", -1, 1046), ("recovery interval (min)", 0, 1047),
    ("remote access", 1, 1048), ("remote admin connections", 0, 1049), ("remote login timeout (s)", 10, 1069),
    ("remote proc trans", 0, 1050), ("remote query timeout (s)", 600, 1051), ("Replication XPs", 0, 1052),
    ("RPC parameter data validation", 0, 1053), ("scan for startup procs", 0, 1054),
    ("server trigger recursion", 1, 1055), ("set working set size", 0, 1056), ("show advanced options", 0, 1057),
    ("SMO and DMO XPs", 1, 1058), ("SQL Mail XPs", 0, 1059), ("transform noise words", 0, 1060),
    ("two digit year cutoff", 2049, 1061), ("user connections", 0, 1062), ("user options", 0, 1063),
    ("Web Assistant Procedures", 0, 1064), ("xp_cmdshell", 0, 1065),
]
# Remote login timeout defaulted to 20 s on the 2005 and 2008 generations (major 9 and 10).
OLD_REMOTE_LOGIN_TIMEOUT = 20


def _major(version: str = "product_version") -> Column:
    return F.split(F.col(version), r"\.")[0].cast("int")


def _build(version: str = "product_version") -> Column:
    return F.split(F.col(version), r"\.")[2].cast("int")


def _major_minor(version: str = "product_version") -> Column:
    """Major version with its first minor digit (10.5), as the build rules use it."""
    parts = F.split(F.col(version), r"\.")
    return (parts[0].cast("int") + F.substring(parts[1], 1, 1).cast("int") / 10.0).cast("double")


def server_config_drift(configs: DataFrame, snapshots: DataFrame, defaults: DataFrame | None = None) -> DataFrame:
    """Settings against defaults (22, one id per setting), set versus running values (81), equal
    min and max memory (190), parallelism at defaults (188), no remote admin connection (100) and
    priority boost (126)."""
    spark = configs.sparkSession
    cfg = latest_capture(configs, ["configuration_id"]).withColumn("_n", F.lower(F.trim("name")))
    snap = latest_capture(snapshots, []).dropDuplicates(["server_name"]).select(
        "server_name", _major().alias("_major"), "cpu_count")
    cfg = cfg.join(snap, "server_name", "left")
    if defaults is None:
        defaults = F.broadcast(spark.createDataFrame(SETTING_DEFAULTS, "name string, default_value long, check_id int"))
    d = defaults.select(F.lower(F.trim("name")).alias("_n"), "default_value", "check_id")
    j = cfg.join(d, "_n")
    default = F.when((F.col("_n") == "remote login timeout (s)") & F.col("_major").isin(9, 10),
                     F.lit(OLD_REMOTE_LOGIN_TIMEOUT)).otherwise(F.col("default_value"))
    differs = (F.col("value_in_use") != default) & ~(
        (F.col("_n") == "min server memory (mb)") & F.col("value_in_use").isin(0, 16))
    f22 = to_findings(j.where(differs).dropDuplicates(["server_name", "configuration_id"]), F.col("check_id"), 200,
                      "Non-Default Server Config", F.trim("name"), subject=F.trim("name"),
                      details_int=F.col("value_in_use"),
                      details=text("Running ", F.col("value_in_use"), "; default ", default))
    pending = cfg.where((F.col("value") != F.col("value_in_use"))
                        & ~((F.col("_n") == "min server memory (mb)") & F.col("value").between(1, 15)))
    f81 = to_findings(pending, 81, 200, "Non-Default Server Config", "Setting changed but not running",
                      subject=F.trim("name"), details_int=F.col("value"),
                      details=text("Set to ", F.col("value"), ", running ", F.col("value_in_use")))
    per = cfg.groupBy("server_name", "check_date").agg(
        *[F.max(F.when(F.col("_n") == n, F.col("value_in_use"))).alias(a) for n, a in [
            ("min server memory (mb)", "_min"), ("max server memory (mb)", "_max"),
            ("cost threshold for parallelism", "_ctp"), ("max degree of parallelism", "_dop"),
            ("remote admin connections", "_dac"), ("priority boost", "_boost")]],
        F.max(F.when(F.col("_n") == "priority boost", F.col("value"))).alias("_boost_set"),
        F.first("cpu_count", ignorenulls=True).alias("_cpus"))
    f190 = to_findings(per.where(F.col("_min") == F.col("_max")), 190, 200, "Performance",
                       "Min and max server memory are equal", details_int=F.col("_max"),
                       details=text("Both are ", F.col("_max"), " MB"))
    f188 = to_findings(per.where((F.col("_ctp") == 5) | ((F.col("_dop") == 0) & (F.col("_cpus") > 8))), 188, 200,
                       "Performance", "Parallelism settings at their defaults",
                       details=text("Cost threshold ", F.col("_ctp"), ", max degree ", F.col("_dop")))
    f100 = to_findings(per.where(F.col("_dac") == 0), 100, 50, "Reliability",
                       "Remote admin connections are disabled", details_int=F.col("_dac"),
                       details=F.lit("The dedicated admin connection is only reachable locally"))
    f126 = to_findings(per.where((F.col("_boost") == 1) | (F.col("_boost_set") == 1)), 126, 5, "Reliability",
                       "Priority boost is enabled", details_int=F.col("_boost"),
                       details=text("Running ", F.col("_boost"), ", set ", F.col("_boost_set")))
    return union_findings([f22, f81, f190, f188, f100, f126])


# ----------------------------------------------------------------------------------------------
# Files and memory
# ----------------------------------------------------------------------------------------------

def file_layout(file_samples: DataFrame, log_segments: DataFrame | None = None,
                database_states: DataFrame | None = None, snapshots: DataFrame | None = None) -> DataFrame:
    """File placement, growth settings, size caps, log counts and sizes and segment counts."""
    f = latest_capture(file_samples, ["database_id", "file_id"]).withColumn("drive", drive_of("physical_name"))
    if snapshots is not None:
        ed = snapshots.groupBy("server_name").agg(F.max_by("engine_edition", "check_date").alias("_ed"))
        f = f.join(ed, "server_name", "left")
    else:
        f = f.withColumn("_ed", F.lit(None).cast("long"))
    on_c = F.col("drive") == "C:"
    path = F.lower("physical_name")
    rules = [
        (24, 170, "File Configuration", "System database on the C drive", on_c & F.col("database_id").isin(1, 3, 4)),
        (25, 20, "File Configuration", "Temp database on the C drive",
         on_c & (F.col("database_id") == 2) & (F.coalesce(F.col("_ed"), F.lit(0)) != 8)),
        (26, 20, "File Configuration", "User database on the C drive",
         on_c & (F.col("database_id") > 4) & (F.coalesce(F.col("_ed"), F.lit(0)) != 8)),
        (148, 170, "File Configuration", "Database file on a network share", F.col("physical_name").startswith("\\\\")),
        (149, 170, "File Configuration", "Database file on a web address", path.startswith("http://")),
        (82, 170, "File Configuration", "Large file grows by a percentage",
         (F.col("size") > 128000) & F.col("is_percent_growth")),
        (158, 170, "File Configuration", "Large file grows by 1 MB",
         (F.col("size") > 128000) & ~F.col("is_percent_growth") & (F.col("growth") == 128)),
        (80, 170, "Reliability", "File has a maximum size",
         ~F.col("max_size").isin(-1, 268435456) & (F.col("type") != 2) & (F.col("database_name") != "DWDiagnostics")),
    ]
    parts = [_rule_scan(f, rules, database=F.col("database_name"), subject=F.col("physical_name"))]
    logs_per_drive = f.where(F.col("type") == 1).groupBy("server_name", "check_date", "database_name", "drive") \
        .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    parts.append(to_findings(logs_per_drive, 41, 170, "File Configuration", "Several log files on one drive",
                             database=F.col("database_name"), subject=F.col("drive"), details_int=F.col("_n"),
                             details=text(F.col("_n"), " log files on ", F.col("drive"))))
    growth_kinds = f.where(F.col("type") == 0).groupBy("server_name", "check_date", "database_name").agg(
        F.count_distinct(F.col("growth"), F.col("is_percent_growth")).alias("_k")).where(F.col("_k") > 1)
    parts.append(to_findings(growth_kinds, 42, 170, "File Configuration", "Data files grow by different amounts",
                             database=F.col("database_name"), details_int=F.col("_k"),
                             details=text(F.col("_k"), " different growth settings")))
    sizes = f.groupBy("server_name", "check_date", "database_id", "database_name").agg(
        F.sum(F.when(F.col("type") == 0, F.col("size"))).alias("_data"),
        F.max(F.when(F.col("type") == 1, F.col("size"))).alias("_log"))
    big_log = sizes.where((F.col("_log") > 125000) & (F.col("_log") > F.coalesce(F.col("_data"), F.lit(0))))
    if database_states is not None:
        snaps_of = _latest_states(database_states).where(F.col("source_database_id").isNotNull()) \
            .select("server_name", "database_id")
        big_log = big_log.join(snaps_of, ["server_name", "database_id"], "left_anti")
    parts.append(to_findings(big_log, 75, 50, "Reliability", "Log file larger than the data",
                             database=F.col("database_name"), details_int=idiv("_log", F.lit(128)),
                             details=text("Log ", idiv("_log", F.lit(128)), " MB, data ",
                                          idiv(F.coalesce(F.col("_data"), F.lit(0)), F.lit(128)), " MB")))
    if log_segments is not None:
        seg = latest_capture(log_segments, ["database_name", "file_id", "start_offset"])
        vlf = seg.groupBy("server_name", "check_date", "database_name").agg(F.count(F.lit(1)).alias("_n")) \
            .where(F.col("_n") > 999)
        parts.append(to_findings(vlf, 69, 170, "Performance", "Too many virtual log segments",
                                 database=F.col("database_name"), details_int=F.col("_n"),
                                 details=text(F.col("_n"), " virtual log segments")))
    return union_findings(parts)


def memory_audit(snapshots: DataFrame, configs: DataFrame, free_floor_kb: int = 20480000000) -> DataFrame:
    """Memory cap above physical memory (50), low available memory (51), large idle memory (165)."""
    s = latest_capture(snapshots, [])
    s = s.dropDuplicates(["server_name", "check_date"])
    maxmem = latest_capture(configs, ["configuration_id"]).where(
        F.lower(F.trim("name")) == "max server memory (mb)").groupBy("server_name") \
        .agg(F.max("value_in_use").alias("_max_mb"))
    j = s.join(maxmem, "server_name", "left")
    f50 = to_findings(j.where(F.col("_max_mb") * 1024 > F.col("total_physical_memory_kb")), 50, 100, "Performance",
                      "Max server memory exceeds physical memory", details_int=F.col("_max_mb"),
                      details=text("Max ", F.col("_max_mb"), " MB for ", idiv("total_physical_memory_kb", F.lit(1024)),
                                   " MB of memory"))
    f51 = to_findings(j.where(F.col("available_physical_memory_kb") < 262144), 51, 1, "Performance",
                      "Memory is nearly exhausted", details_int=F.col("available_physical_memory_kb"),
                      details=text(F.col("available_physical_memory_kb"), " KB available"))
    idle = j.where((F.col("total_physical_memory_kb") > free_floor_kb)
                   & (F.col("available_physical_memory_kb") * 10 >= F.col("total_physical_memory_kb") * 3)
                   & ~F.coalesce(F.col("edition"), F.lit("")).contains("Standard"))
    f165 = to_findings(idle, 165, 50, "Performance", "Much memory stays unused",
                       details_int=F.col("available_physical_memory_kb"),
                       details=text(F.col("available_physical_memory_kb"), " KB of ", F.col("total_physical_memory_kb"),
                                    " KB free"))
    return union_findings([f50, f51, f165])


# ----------------------------------------------------------------------------------------------
# Lifetime waits
# ----------------------------------------------------------------------------------------------

def wait_audit(waits: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Cleared wait statistics (185), poison (107) and range-lock (121) waits over an uptime
    limit, significant waits (152), and a clean bill when none of those fired (153)."""
    w = latest_capture(waits, ["wait_type"])
    period = wait_observation_period(w, snapshots)
    f185 = to_findings(period.where("counters_cleared"), 185, 240, "Wait Stats", "Wait statistics were cleared",
                       details_int=idiv("period_ms", F.lit(60000)),
                       details=text("Waits have accumulated for ", idiv("period_ms", F.lit(60000)), " minutes"))
    snaps = latest_capture(snapshots, []).dropDuplicates(["server_name"]).select("server_name", "start_time")
    wl = w.join(snaps, "server_name")
    hours = F.floor((F.unix_seconds("check_date") - F.unix_seconds("start_time")) / 3600)
    limit = F.greatest(F.lit(60000), hours * 5000)
    poison = wl.where(F.col("wait_type").isin(lookups.POISON_WAITS) & (F.col("wait_time_ms") > limit))
    f107 = to_findings(poison, 107, 50, "Server Performance", F.concat(F.lit("Poison wait: "), F.col("wait_type")),
                       subject=F.col("wait_type"), details_int=idiv("wait_time_ms", F.lit(1000)),
                       details=text(idiv("wait_time_ms", F.lit(1000)), " s since start-up"))
    rng = wl.where(F.col("wait_type").isin(lookups.RANGE_LOCK_WAITS)).groupBy("server_name", "check_date", "start_time") \
        .agg(F.sum("wait_time_ms").alias("wait_time_ms"))
    rng = rng.where(F.col("wait_time_ms") > limit)
    f121 = to_findings(rng, 121, 50, "Server Performance", "Serializable range locks are waited on",
                       details_int=idiv("wait_time_ms", F.lit(1000)),
                       details=text(idiv("wait_time_ms", F.lit(1000)), " s of range-lock waits"))
    sig = significant_waits(w, snapshots)
    f152 = to_findings(sig, 152, 240, "Wait Stats", F.col("wait_type"), subject=F.col("wait_type"),
                       details_int=F.round(F.col("wait_hours")).cast("long"),
                       details=text(F.col("wait_hours"), " hours, ", F.col("minutes_per_hour"), " min per hour"))
    fired = union_findings([f107, f121, f152]).select("server_name").distinct()
    clean = period.select("server_name", "check_date").distinct().join(fired, "server_name", "left_anti")
    f153 = to_findings(clean, 153, 240, "Wait Stats", "No significant waits",
                       details=F.lit("No poison, range-lock or significant waits"))
    return union_findings([f185, f107, f121, f152, f153])


# ----------------------------------------------------------------------------------------------
# Builds, editions, services, naming, topology, security
# ----------------------------------------------------------------------------------------------

def build_audit(snapshots: DataFrame, database_states: DataFrame | None = None) -> DataFrame:
    """Unsupported (128), known-bad (129, 157) and outdated builds (189, 216, and 217 against the
    newest build of the same major version in the fleet), and unsuitable editions (97, 154, 173, 182)."""
    s = latest_capture(snapshots, []).dropDuplicates(["server_name"])
    s = s.withColumn("_mm", _major_minor()).withColumn("_major", _major()).withColumn("_b", _build())
    mm, b = F.col("_mm"), F.col("_b")
    not_managed = F.coalesce(F.col("engine_edition"), F.lit(0)) != 8
    unsupported = ((mm == 14) & (b < 1000)) | ((mm == 13) & (b < 4001)) | ((mm == 12) & (b < 5000)) | \
        ((mm == 11) & (b < 6020)) | ((mm == 10.5) & (b < 6000)) | ((mm == 10) & (b < 6000)) | (F.col("_major") == 9)
    dangerous = ((mm == 11) & (b.between(3000, 3436) | (b == 5058))) | ((mm == 12) & b.between(2000, 2342))
    buggy = ((mm == 10) & (b.between(5500, 5512) | b.between(5750, 5867))) | \
        ((mm == 10.5) & (b.between(4000, 4017) | b.between(4251, 4319))) | \
        ((mm == 11) & (b.between(3000, 3129) | b.between(3300, 3447))) | \
        ((mm == 12) & (b.between(2000, 2253) | b.between(2300, 2370)))
    edition = F.coalesce(F.col("edition"), F.lit(""))
    std_old = (mm == 13) & edition.contains("Standard") & (b < 4001)
    old_14 = (mm == 14) & (b < 3015)
    newest = s.groupBy("_major").agg(F.max("_b").alias("_newest"))
    s = s.join(newest, "_major", "left")
    if database_states is not None:
        qs_on = _latest_states(database_states).where(F.col("is_query_store_on")).select("server_name").distinct() \
            .withColumn("_qs", F.lit(True))
        s = s.join(qs_on, "server_name", "left")
    else:
        s = s.withColumn("_qs", F.lit(None).cast("boolean"))
    known = ["Standard", "Enterprise", "Data Center", "Developer", "Business Intelligence"]
    known_edition = F.lit(False)
    for k in known:
        known_edition = known_edition | edition.contains(k)
    rules = [
        (128, 20, "Reliability", "Unsupported build", not_managed & unsupported),
        (129, 20, "Reliability", "Build with a known data-loss bug", not_managed & dangerous),
        (157, 20, "Reliability", "Build with a known bug", not_managed & buggy),
        (189, 100, "Reliability", "Standard edition below the feature-rich update", not_managed & std_old),
        (216, 100, "Reliability", "Build below the recommended update", not_managed & old_14),
        (217, 100, "Reliability", "A newer build of this version runs in the fleet",
         ~F.coalesce(F.col("engine_edition"), F.lit(0)).isin(5, 8) & (b < F.col("_newest"))
         & ~(unsupported | dangerous | buggy | std_old | old_14)),
        (97, 100, "Licensing", "Unusual edition", ~known_edition),
        (154, 10, "Performance", "32-bit edition", not_managed & ~edition.contains("64")),
        (173, 200, "Licensing", "Developer or evaluation edition",
         edition.contains("Developer") | edition.contains("Evaluation")),
        (182, 20, "Reliability", "Query store on a build with a known issue",
         (F.col("_major") >= 13) & (b < 2149) & ~edition.contains("Enterprise") & ~edition.contains("Developer")
         & F.coalesce(F.col("_qs"), F.lit(False))),
    ]
    return _rule_scan(s, rules, subject=F.col("product_version"),
                      details=text(F.col("product_version"), " ", F.col("edition")))


def service_audit(snapshots: DataFrame) -> DataFrame:
    """Recent service or host restart (216) and instance naming (70) from the landed host facts."""
    s = latest_capture(snapshots, []).dropDuplicates(["server_name"])
    latest_start = F.greatest(F.col("start_time"), F.coalesce(F.col("host_boot_time"), F.col("start_time")))
    recent = s.where(latest_start > F.col("check_date") - F.expr("INTERVAL 24 HOURS"))
    f216 = to_findings(recent, 216, 10, "Reliability", "Server restarted in the last 24 hours",
                       details_int=minutes_crossed(latest_start, F.col("check_date")),
                       details=text("Service start ", F.col("start_time"), ", host boot ", F.col("host_boot_time")))
    default_instance = ~F.col("server_name").contains("\\")
    misnamed = s.where(F.col("configured_name").isNull() | (
        default_instance & ~F.coalesce(F.col("is_clustered"), F.lit(False))
        & (F.upper("configured_name") != F.upper("host_name"))))
    f70 = to_findings(misnamed, 70, 200, "Informational", "Configured server name does not match the host",
                      subject=F.col("configured_name"),
                      details=text("Configured ", F.col("configured_name"), ", host ", F.col("host_name")))
    return union_findings([f216, f70])


def topology_audit(snapshots: DataFrame) -> DataFrame:
    """Cluster membership (53) and schedulers fewer than logical CPUs (101)."""
    s = latest_capture(snapshots, []).dropDuplicates(["server_name"])
    f53 = to_findings(s.where(F.col("is_clustered")), 53, 200, "High Availability", "Cluster node",
                      details=F.lit("The instance runs on a failover cluster"))
    f101 = to_findings(s.where(F.col("scheduler_count") < F.col("cpu_count")), 101, 50, "Performance",
                       "Some CPUs have no online scheduler", details_int=F.col("cpu_count") - F.col("scheduler_count"),
                       details=text(F.col("scheduler_count"), " schedulers for ", F.col("cpu_count"), " CPUs"))
    return union_findings([f53, f101])


def security_audit(database_states: DataFrame) -> DataFrame:
    """Database owners other than sa (55) or unknown (213)."""
    dbs = _latest_states(database_states)
    f55 = to_findings(dbs.where(F.col("owner_name").isNotNull() & (F.lower("owner_name") != "sa")), 55, 230,
                      "Security", "Database owner is not sa", database=F.col("name"), subject=F.col("owner_name"),
                      details=text("Owned by ", F.col("owner_name")))
    f213 = to_findings(dbs.where(F.col("owner_name").isNull()), 213, 230, "Security", "Database owner is unknown",
                       database=F.col("name"), details=F.lit("The owner no longer maps to a login"))
    return union_findings([f55, f213])


# ----------------------------------------------------------------------------------------------
# Event trace
# ----------------------------------------------------------------------------------------------

def _trace_events(trace: DataFrame, wanted: Column, columns: list[str]) -> DataFrame:
    """Each wanted event once per (server, event_sequence), with `check_date` = the server's latest extract.

    An event's earliest extract decides whether it is wanted, so every event takes part in bringing overlapping extracts
    together. Only the given columns of wanted rows do: the texts of all others never leave the scan.
    """
    rows = trace.select("server_name", "event_sequence", "check_date", F.coalesce(wanted, F.lit(False)).alias("_wanted"),
                        *[F.when(wanted, F.col(c)).alias(c) for c in columns])
    ev = earliest_extract(rows, ["server_name", "event_sequence"]).where("_wanted").drop("check_date", "_wanted")
    now = trace.groupBy("server_name").agg(F.max("check_date").alias("check_date"))
    return ev.join(now, "server_name")


def _is_incident() -> Column:
    return (F.col("event_class") == 22) & (F.col("severity") >= 17) | F.col("event_class").isin(92, 93, 94, 95)


def _is_admin_command() -> Column:
    return F.col("event_class") == 116


def _is_job_step() -> Column:
    return F.col("application_name").startswith("SQLAgent - TSQL JobStep")


def audited_events(trace: DataFrame) -> DataFrame:
    """The events that any of the trace rules reads, from one pass over the trace. Each rule family takes them as `events`
    in place of its own pass. Only commands keep their text."""
    commands = trace.withColumn("text_data", F.when(_is_admin_command(), F.col("text_data")))
    return _trace_events(commands, _is_incident() | _is_admin_command() | _is_job_step(),
                         ["event_class", "severity", "duration", "database_name", "start_time", "text_data", "nt_user_name",
                          "login_name", "application_name"])


def trace_findings(trace: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """Severe errors (150), slow file growths (151) and automatic shrinks (206) in 30 days."""
    if events is None:
        events = _trace_events(trace, _is_incident(), ["event_class", "severity", "duration", "database_name", "start_time"])
    ev = events.where(F.col("start_time") >= F.col("check_date") - F.expr("INTERVAL 30 DAYS"))
    errors = ev.where((F.col("event_class") == 22) & (F.col("severity") >= 17)) \
        .groupBy("server_name", "check_date").agg(F.count(F.lit(1)).alias("_n"))
    f150 = to_findings(errors, 150, 50, "Reliability", "Severe errors in the error log", details_int=F.col("_n"),
                       details=text(F.col("_n"), " errors of severity 17 or more in 30 days"))
    growth = ev.where(F.col("event_class").isin(92, 93) & (F.col("duration") > 15000000)) \
        .groupBy("server_name", "check_date", "database_name").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    f151 = to_findings(growth, 151, 50, "Performance", "Slow file growths", database=F.col("database_name"),
                       details_int=F.col("_n"), details=text(F.col("_n"), " growths took over 15 s"))
    shrink = ev.where(F.col("event_class").isin(94, 95) & F.col("duration").isNotNull()) \
        .groupBy("server_name", "check_date", "database_name").agg(
            F.call_function("div", idiv(F.sum("duration"), F.count(F.lit(1))), F.lit(1000000).cast("long"))
            .alias("_mean_s")).where(F.col("_mean_s") > 5)
    f206 = to_findings(shrink, 206, 10, "Performance", "Slow automatic shrinks", database=F.col("database_name"),
                       details_int=F.col("_mean_s"), details=text("Shrinks take ", F.col("_mean_s"), " s on average"))
    return union_findings([f150, f151, f206])


def admin_command_forms(text_col: str = "text_data") -> tuple[Column, Column]:
    """(full, short) forms of an administrative command: upper-cased and trimmed, cut before
    ' WITH'; the short form is also cut before '('."""
    full = F.substring_index(F.trim(F.upper(F.col(text_col))), " WITH", 1)
    short = F.substring_index(full, "(", 1)
    return full, short


def admin_commands(trace: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """Each administrative command once, with both of its forms (`_full`, `_short`) and the user who gave it (`_user`)."""
    if events is None:
        ev = _trace_events(trace, _is_admin_command(),
                           ["text_data", "nt_user_name", "login_name", "application_name", "start_time"])
    else:
        ev = events.where(_is_admin_command())
    full, short = admin_command_forms()
    return ev.withColumn("_full", full).withColumn("_short", F.rtrim(short)).withColumn(
        "_user", F.when(F.coalesce(F.col("nt_user_name"), F.lit("")) != "", F.col("nt_user_name"))
        .otherwise(F.col("login_name")))


def is_buffer_clear() -> Column:
    return F.rtrim(F.col("_full")) == "DBCC DROPCLEANBUFFERS"


def is_plan_clear() -> Column:
    return F.rtrim(F.col("_full")) == "DBCC FREEPROCCACHE"


def is_shrink() -> Column:
    return F.col("_short").startswith("DBCC SHRINK")


def admin_command_findings(trace: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """Unusual administrative commands (203) and, per user, cache and buffer clears (207, 208),
    wait-statistic clears (205), page writes (209) and shrinks (210)."""
    ev = admin_commands(trace, events)
    benign = None
    for p in lookups.BENIGN_ADMIN_COMMANDS:
        c = F.coalesce(F.col("_full"), F.lit("")).like(p)
        benign = c if benign is None else benign | c
    app = F.lower(F.coalesce(F.col("application_name"), F.lit("")))
    monitor = None
    for p in lookups.MONITOR_APPLICATIONS:
        c = app.like(p.lower())
        monitor = c if monitor is None else monitor | c
    unusual = ev.where(~benign & ~monitor).groupBy("server_name", "check_date").agg(
        F.count(F.lit(1)).alias("_n"), F.min("start_time").alias("_first"), F.max("start_time").alias("_last"))
    f203 = to_findings(unusual.where(F.col("_n") > 0), 203, 50, "Administrative Commands", "Unusual commands",
                       details_int=F.col("_n"),
                       details=text(F.col("_n"), " commands between ", F.col("_first"), " and ", F.col("_last")))
    compact = F.translate(F.col("_full"), " '\"", "")
    per_user_rules = [
        (207, 10, "Buffer pool was emptied", is_buffer_clear()),
        (208, 10, "Plan cache was emptied", is_plan_clear()),
        (205, 50, "Wait statistics were cleared", compact.startswith("DBCCSQLPERF(SYS.DM_OS_WAIT_STATS,CLEAR")),
        (209, 50, "Pages were written directly", F.col("_short") == "DBCC WRITEPAGE"),
        (210, 10, "Files were shrunk", is_shrink()),
    ]
    counted = [F.struct(F.count(F.when(cond, 1)).alias("n"), F.max(F.when(cond, F.col("start_time"))).alias("last")).alias(f"_{cid}")
               for cid, _, _, cond in per_user_rules]
    users = ev.groupBy("server_name", "check_date", "_user").agg(*counted)
    return union_findings([f203, rule_findings(users, [
        (F.col(f"_{cid}.n") > 0, cid, prio, "Administrative Commands", title,
         dict(subject=F.col("_user"), details_int=F.col(f"_{cid}.n"),
              details=text(F.col(f"_{cid}.n"), " time(s), last at ", F.col(f"_{cid}.last"))))
        for cid, prio, title, _ in per_user_rules])])


AGENT_JOB_STEP = r"^SQLAgent - TSQL JobStep \(Job (0x[0-9A-Fa-f]+) .*Step (\d+)\)"


def job_audit(trace: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """Agent job steps that shrink files (79) and jobs starting at the same moment (123), from
    the events agent job steps leave in the trace."""
    if events is None:
        events = _trace_events(trace, _is_job_step(), ["application_name", "event_class", "text_data", "start_time"])
    jobs = events.withColumn("_job", F.regexp_extract("application_name", AGENT_JOB_STEP, 1)).where(F.col("_job") != "")
    full, _ = admin_command_forms()
    shrink = jobs.where((F.col("event_class") == 116) & (full.contains("SHRINKDATABASE") | full.contains("SHRINKFILE")))
    g = shrink.groupBy("server_name", "check_date", "_job").agg(F.max("start_time").alias("_last"),
                                                                 F.count(F.lit(1)).alias("_n"))
    prio = F.when(F.col("_last") >= F.col("check_date") - F.expr("INTERVAL 30 DAYS"), 100).otherwise(200)
    f79 = to_findings(g, 79, prio, "Performance", "Agent job shrinks files", subject=F.col("_job"),
                      details_int=F.col("_n"), details=text("Last shrink at ", F.col("_last")))
    starts = jobs.where(F.col("start_time") >= F.col("check_date") - F.expr("INTERVAL 14 DAYS")) \
        .groupBy("server_name", "check_date", "start_time").agg(F.count_distinct("_job").alias("_jobs")) \
        .where(F.col("_jobs") > 1)
    collide = starts.groupBy("server_name", "check_date").agg(F.count(F.lit(1)).alias("_n"),
                                                              F.max("start_time").alias("_last"))
    f123 = to_findings(collide, 123, 200, "Performance", "Agent jobs start at the same moment",
                       details_int=F.col("_n"), details=text(F.col("_n"), " moments with several job starts, last ",
                                                             F.col("_last")))
    return union_findings([f79, f123])


# ----------------------------------------------------------------------------------------------
# Transactions
# ----------------------------------------------------------------------------------------------

def transaction_audit(counters: DataFrame, snapshots: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Deadlock rate since start-up (124), in-memory transaction failures (147) and open implicit
    transactions per database (215)."""
    from .counters import object_suffix, trim_names

    c = trim_names(latest_capture(counters)).dropDuplicates()
    snaps = latest_capture(snapshots, []).dropDuplicates(["server_name"]).select("server_name", "start_time")
    dl = (c.where((F.lower(object_suffix("object_name")) == "locks")
                  & (F.lower("counter_name") == "number of deadlocks/sec") & (F.col("instance_name") == "_Total"))
          .groupBy("server_name", "check_date").agg(F.max("cntr_value").alias("_deadlocks")).join(snaps, "server_name"))
    days = F.datediff(F.to_date("check_date"), F.to_date("start_time"))
    hours = (F.unix_seconds("check_date") - F.unix_seconds("start_time")) / 3600.0
    f124 = to_findings(dl.where((days > 0) & (F.col("_deadlocks") / days > 10)), 124, 150, "Performance",
                       "Frequent deadlocks", details_int=F.col("_deadlocks"),
                       details=text(F.round(F.col("_deadlocks") / (hours / 24), 1), " deadlocks per day"))
    xtp = (c.where(F.lower("object_name").contains("xtp transactions")
                   & F.lower("counter_name").isin("transactions aborted/sec", "transactions aborted by user/sec",
                                                  "transaction validation failures/sec", "commit dependencies taken/sec"))
           .where(F.col("cntr_value") != 0)
           .groupBy("server_name", "check_date").agg(F.sum("cntr_value").alias("_n")))
    f147 = to_findings(xtp, 147, 100, "In-Memory OLTP", "In-memory transactions fail", details_int=F.col("_n"),
                       details=text(F.col("_n"), " failed in-memory transactions"))
    parts = [f124, f147]
    if requests is not None:
        r = latest_capture(requests).dropDuplicates().where(F.col("transaction_name") == "implicit_transaction")
        g = r.groupBy("server_name", "check_date", "database_id", "transaction_type").agg(
            F.count(F.lit(1)).alias("_n"), F.min("start_time").alias("_oldest"))
        parts.append(to_findings(g, 215, 100, "Query Problems", "Open implicit transactions",
                                 subject=F.col("database_id").cast("string"), details_int=F.col("_n"),
                                 details=text(F.col("_n"), " open, oldest since ", F.col("_oldest"))))
    return union_findings(parts)
