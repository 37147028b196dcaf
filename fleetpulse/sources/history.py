"""Histories and current-state tables kept as Parquet in a shared folder.

Two kinds of table:

* Append histories (waits, files, counters): day-partitioned Parquet. A load appends only rows
  whose key is not yet present, so a load that stopped half way, or ran twice, adds nothing twice
  (Spark commits each task's files atomically; the anti-join skips whatever was committed).
* Versioned tables (retention rewrites, upserts, findings history): each rewrite goes to a new
  `v=<n>` folder, and a version counts only once Spark has committed it (its `_SUCCESS` marker),
  so readers never see a partial table. The findings history's versions hold only the days a run
  touched, and each day is read from the newest committed version holding it. Earlier versions
  are left in place for the operator to expire; nothing here deletes data.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import shared_dir
from .schemas import SUITED_FINDING_SCHEMA


def table_root(spark: SparkSession, name: str, source: str) -> str:
    """`<shared folder>/fleetpulse/<name>/<digest of the source>`: one table per job and input."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/fleetpulse/{name}/{digest}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


# ---------------------------------------------------------------------------------------------
# Append histories
# ---------------------------------------------------------------------------------------------

def append_new(spark: SparkSession, rows: DataFrame, target: str, keys: list[str], partition_by: str) -> DataFrame:
    """Create the table if absent, else append the rows whose key it does not hold yet.

    A key's day never changes, so only the partitions between the first and the last day of `rows` are read for
    comparison. Returns the whole table after the load.
    """
    first, last = rows.agg(F.min(partition_by), F.max(partition_by)).first()
    rows = rows.dropDuplicates(keys)
    if path_exists(spark, target):  # a first load that stopped half way may have left files, too
        held = spark.read.schema(rows.schema).parquet(target)
        if first is None:
            held = held.where(F.col(partition_by).isNull())
        else:
            held = held.where(F.col(partition_by).between(first, last) | F.col(partition_by).isNull())
        new = rows.join(held.select(*keys), keys, "left_anti")
        new.write.mode("append").partitionBy(partition_by).parquet(target)
    else:
        rows.write.mode("errorifexists").partitionBy(partition_by).parquet(target)
    # Read with the rows' schema: a load with no rows leaves a committed table without data files.
    return spark.read.schema(rows.schema).parquet(target).select(*rows.columns)


WAIT_HISTORY_COLUMNS = ["server_name", "check_date", "check_day", "wait_type", "waiting_tasks_count", "wait_time_ms",
                        "signal_wait_time_ms"]


def wait_history_load(spark: SparkSession, waits: DataFrame, target: str) -> DataFrame:
    """Keep waits with time and tasks, one row per (server, capture, wait type), by day."""
    rows = (waits.where((F.col("wait_time_ms") > 0) & (F.col("waiting_tasks_count") > 0))
            .withColumn("check_day", F.to_date("check_date")).select(*WAIT_HISTORY_COLUMNS))
    return append_new(spark, rows, target, ["server_name", "check_date", "wait_type"], "check_day")


FILE_HISTORY_COLUMNS = ["server_name", "check_date", "check_day", "database_id", "file_id", "database_name",
                        "physical_name", "type", "size", "num_of_reads", "io_stall_read_ms", "num_of_writes",
                        "io_stall_write_ms", "bytes_read", "bytes_written"]


def file_history_load(spark: SparkSession, file_samples: DataFrame, target: str) -> DataFrame:
    rows = file_samples.withColumn("check_day", F.to_date("check_date")).select(*FILE_HISTORY_COLUMNS)
    return append_new(spark, rows, target, ["server_name", "check_date", "database_id", "file_id"], "check_day")


COUNTER_HISTORY_COLUMNS = ["server_name", "check_date", "check_day", "object_name", "counter_name", "instance_name",
                           "cntr_value", "cntr_type"]


def counter_history_load(spark: SparkSession, counters: DataFrame, target: str) -> DataFrame:
    """Trimmed counter names; an instance empty after trimming becomes null. Keys compare with
    nulls equal, so the null instance is encoded for the anti-join and restored after."""
    inst = F.rtrim("instance_name")
    rows = counters.select(
        "server_name", "check_date", F.to_date("check_date").alias("check_day"),
        F.rtrim("object_name").alias("object_name"), F.rtrim("counter_name").alias("counter_name"),
        F.when(inst == "", None).otherwise(inst).alias("instance_name"), "cntr_value", "cntr_type")
    keys = ["server_name", "check_date", "object_name", "counter_name", "_inst_key"]
    keyed = rows.withColumn("_inst_key", F.coalesce(F.concat(F.lit("="), F.col("instance_name")), F.lit("null")))
    out = append_new(spark, keyed, target, keys, "check_day")
    return out.select(*COUNTER_HISTORY_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Versioned tables
# ---------------------------------------------------------------------------------------------

_VERSION = re.compile(r"^v=(\d+)$")


def _versions(spark: SparkSession, root: str) -> list[int]:
    if not path_exists(spark, root):
        return []
    fs, p = _fs(spark, root)
    out = []
    for st in fs.listStatus(p):
        m = _VERSION.match(st.getPath().getName())
        if m and st.isDirectory():
            out.append(int(m.group(1)))
    return sorted(out)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version, or None."""
    for v in reversed(_versions(spark, root)):
        path = f"{root}/v={v}"
        if _committed(spark, path):
            return path
    return None


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """Rows of the current version; an empty table of `schema` when none is committed yet."""
    path = current_version(spark, root)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {root}")
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_version(spark: SparkSession, df: DataFrame, root: str, partition_by: str | None = None) -> str:
    """Write `df` as the next version; it becomes current when Spark commits it."""
    versions = _versions(spark, root)
    path = f"{root}/v={(versions[-1] + 1) if versions else 0}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def rewrite(spark: SparkSession, root: str, build, schema, partition_by: str | None = None) -> DataFrame:
    """New version = build(current rows). The result is materialised in the new folder before
    it replaces the old one, which also cuts the lineage of repeated rewrites."""
    current = read_current(spark, root, schema)
    path = write_version(spark, build(current), root, partition_by)
    return spark.read.schema(schema).parquet(path)


def history_retention(spark: SparkSession, root: str, history: DataFrame | None = None, as_of=None, days: int = 7,
                      servers: list[str] | None = None) -> DataFrame:
    """Drop the named servers' rows captured before midnight of (as_of - days); keep the rest.

    Survivors are written as a new version, so a reader sees either the old or the new table.
    """
    schema = (history if history is not None else read_current(spark, root)).schema

    def build(current: DataFrame) -> DataFrame:
        base = history if history is not None else current
        as_of_col = F.lit(as_of).cast("timestamp") if as_of is not None else base.agg(F.max("check_date")).scalar()
        cutoff = F.date_sub(F.to_date(as_of_col), days).cast("timestamp")
        target = F.lit(True) if servers is None else F.col("server_name").isin(servers)
        return base.where(~(target & (F.col("check_date") < cutoff)))

    return rewrite(spark, root, build, schema, "check_day" if "check_day" in schema.fieldNames() else None)


def upsert_latest(spark: SparkSession, root: str, incoming: DataFrame, keys: list[str], order: str,
                  newest_wins: bool, first_col: str) -> DataFrame:
    """Merge captures into a table with one row per key: the row with the newest (or oldest)
    `order` wins, and `first_col` keeps the smallest `order` ever seen. Any merge order or batch
    split gives the same table."""
    incoming = incoming.withColumn(first_col, F.col(order))
    schema = incoming.schema

    def build(current: DataFrame) -> DataFrame:
        both = current.unionByName(incoming)
        first = both.groupBy(*keys).agg(F.min(first_col).alias("_first"))
        ordering = F.desc(order) if newest_wins else F.asc(order)
        w = Window.partitionBy(*keys).orderBy(ordering, *[F.asc(c) for c in both.columns if c not in keys])
        win = both.dropDuplicates().withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", first_col)
        return win.join(first, keys).withColumnRenamed("_first", first_col).select(*schema.fieldNames())

    return rewrite(spark, root, build, schema)


STATE_COLUMNS = ["server_name", "database_id", "name", "check_date", "state", "recovery_model", "compatibility_level",
                 "owner_name", "collation_name", "last_good_check_date", "is_read_only"]


def database_state_upsert(spark: SparkSession, root: str, database_states: DataFrame) -> DataFrame:
    """Current state of every database in the fleet; the newest capture wins."""
    rows = database_states.select(*STATE_COLUMNS)
    out = upsert_latest(spark, root, rows, ["server_name", "database_id"], "check_date", True, "first_seen")
    return out.select("server_name", "database_id", "name", "check_date", "first_seen", *STATE_COLUMNS[4:])


TRACE_HISTORY_COLUMNS = ["server_name", "event_sequence", "check_date", "event_class", "start_time", "text_data",
                         "database_name", "login_name", "application_name", "duration"]


def trace_history_merge(spark: SparkSession, root: str, trace: DataFrame) -> DataFrame:
    """One row per (server, event sequence) from its earliest extract."""
    rows = trace.select(*TRACE_HISTORY_COLUMNS)
    out = upsert_latest(spark, root, rows, ["server_name", "event_sequence"], "check_date", False, "first_extracted")
    return out.select("server_name", "event_sequence", "first_extracted", "event_class", "start_time", "text_data",
                      "database_name", "login_name", "application_name", "duration")


def _newest_days(spark: SparkSession, root: str) -> dict[str, int]:
    """For each `check_day=` folder, the newest committed version that holds it."""
    newest: dict[str, int] = {}
    for v in _versions(spark, root):
        path = f"{root}/v={v}"
        if not _committed(spark, path):
            continue
        fs, p = _fs(spark, path)
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("check_day="):
                newest[name] = v
    return newest


def read_day_versioned(spark: SparkSession, root: str, schema) -> DataFrame:
    """Rows of a table whose versions each hold only the days they rewrote: every day is read
    from the newest committed version that holds it."""
    newest = _newest_days(spark, root)
    if not newest:
        return spark.createDataFrame([], schema)
    paths = [f"{root}/v={v}/{day}" for day, v in sorted(newest.items())]
    return (spark.read.schema(schema).option("basePath", root).parquet(*paths)
            .select(*schema.fieldNames()))


FINDINGS_HISTORY_SCHEMA = T.StructType(SUITED_FINDING_SCHEMA.fields + [T.StructField("check_day", T.DateType())])


def read_findings_history(spark: SparkSession, root: str) -> DataFrame:
    return read_day_versioned(spark, root, FINDINGS_HISTORY_SCHEMA).drop("check_day")


def findings_history_append(spark: SparkSession, root: str, findings: DataFrame,
                            replace_by: tuple[str, ...] = ("server_name", "check_date", "suite")) -> DataFrame:
    """Add a run's findings; findings already held for the same `replace_by` key (by default
    server, capture and suite) are replaced, not repeated.

    A run writes a new version holding only the days it touches, so its cost follows the run,
    not the length of the history; a day becomes visible in its new form once Spark commits the
    version. The touched days are a short list (the days of one run's captures). The findings are computed once and
    checkpointed, as the list of days, the comparison with held findings and the write all read them.
    """
    incoming = (findings.select(*SUITED_FINDING_SCHEMA.fieldNames()).dropDuplicates()
                .withColumn("check_day", F.to_date("check_date")).checkpoint())
    days = sorted(r.check_day for r in incoming.select("check_day").distinct().collect())
    if days:
        touched = read_day_versioned(spark, root, FINDINGS_HISTORY_SCHEMA).where(F.col("check_day").isin(days))
        kept = touched.join(incoming.select(*replace_by).distinct(), list(replace_by), "left_anti")
        write_version(spark, kept.unionByName(incoming), root, "check_day")
    return read_findings_history(spark, root)


# ---------------------------------------------------------------------------------------------
# Validated ingest
# ---------------------------------------------------------------------------------------------

def classify_waits(waits: DataFrame) -> DataFrame:
    """Status 'ok' or 'quarantined' with the first broken rule as the reason."""
    counts = ["waiting_tasks_count", "wait_time_ms", "signal_wait_time_ms"]
    any_null = F.lit(False)
    any_negative = F.lit(False)
    for c in counts:
        any_null = any_null | F.col(c).isNull()
        any_negative = any_negative | (F.col(c) < 0)
    reason = (F.when(any_null, "null_value").when(any_negative, "negative")
              .when(F.col("signal_wait_time_ms") > F.col("wait_time_ms"), "signal_exceeds_wait"))
    return waits.dropDuplicates().withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), "ok").otherwise("quarantined")).select(
        *waits.columns, "status", "reason")


def wait_capture_ingest(spark: SparkSession, waits: DataFrame, clean_target: str, quarantine_target: str) -> DataFrame:
    """Write good rows to the clean table and bad rows, with their reason, to the quarantine
    table; both appends skip rows already held. Returns every distinct input row classified."""
    classified = classify_waits(waits)
    keys = [c for c in waits.columns]
    good = classified.where(F.col("status") == "ok").drop("status", "reason").withColumn("check_day",
                                                                                          F.to_date("check_date"))
    bad = classified.where(F.col("status") != "ok").withColumn("check_day", F.to_date("check_date"))
    _append_rows(spark, good, clean_target, keys)
    _append_rows(spark, bad, quarantine_target, keys)
    return classified


def _append_rows(spark: SparkSession, rows: DataFrame, target: str, keys: list[str]) -> None:
    # Full-row keys may hold nulls; compare them null-safely through a row digest.
    digest = F.sha2(F.to_json(F.struct(*[F.col(k) for k in keys])), 256)
    keyed = rows.withColumn("_row_key", digest)
    append_new(spark, keyed, target, ["_row_key"], "check_day")
