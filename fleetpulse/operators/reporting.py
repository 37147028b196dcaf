"""Working with findings: suppress, filter, summarise, rank, count, render, recommend, look up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.schemas import SUITED_FINDING_COLUMNS
from .waits import poison_metric_of_wait, top_metric_of_wait

# Checks that do not apply to editions without an agent and alerting.
EXPRESS_SKIPPED_CHECKS = [30, 31, 61, 73, 96]
# Skipping the server-settings check also skips each setting's own id.
SETTING_IDS = (1001, 1076)

SKIP_SCHEMA = "server_name string, database_name string, check_id int"


def skips_df(spark: SparkSession, skips=None) -> DataFrame:
    return spark.createDataFrame(list(skips or []), SKIP_SCHEMA)


def suppress_findings(findings: DataFrame, skips: DataFrame | None = None, snapshots: DataFrame | None = None) -> DataFrame:
    """Remove findings matched by suppression entries, and checks that do not apply to Express.

    An entry's null server matches every server; null database and check together remove all of
    a server's findings; a null field otherwise matches anything. Names compare case-blind. The
    entry list is small and broadcast; the anti-join keeps every other finding unchanged.
    """
    out = findings
    if skips is not None:
        s = F.broadcast(skips.select(F.lower("server_name").alias("_ss"), F.lower("database_name").alias("_sd"),
                                     F.col("check_id").alias("_sc")))
        check_match = (s["_sc"] == out["check_id"]) | (
            (s["_sc"] == 22) & out["check_id"].between(*SETTING_IDS))
        cond = ((s["_ss"].isNull() | (s["_ss"] == F.lower(out["server_name"])))
                & (s["_sd"].isNull() | (s["_sd"] == F.lower(out["database_name"])))
                & (s["_sc"].isNull() | check_match))
        out = out.join(s, cond, "left_anti")
    if snapshots is not None:
        express = (snapshots.groupBy("server_name").agg(F.max_by("edition", "check_date").alias("_ed"))
                   .where(F.col("_ed").contains("Express")).select("server_name"))
        out = out.join(express.withColumn("_express", F.lit(True)), "server_name", "left") \
            .where(~(F.coalesce(F.col("_express"), F.lit(False)) & F.col("check_id").isin(EXPRESS_SKIPPED_CHECKS))) \
            .drop("_express")
    return out.select(*findings.columns)


def filter_findings(findings: DataFrame, lo: int | None = None, hi: int | None = None,
                    server_info: bool = True) -> DataFrame:
    """Keep an inclusive priority band; without server information, drop priorities 250, 251, 255."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("priority") >= lo)
    if hi is not None:
        cond = cond & (F.col("priority") <= hi)
    if not server_info:
        cond = cond & ~F.col("priority").isin(250, 251, 255)
    return findings.where(cond)


def report_order_window() -> Window:
    """Report order within a capture. Audit: priority, group, title, database, details; sampled
    findings put the dominant waits (check 6) by waiting time, longest first."""
    sampled_wait = F.when((F.col("suite") == "sampled") & (F.col("check_id") == 6), -F.col("details_int"))
    return Window.partitionBy("server_name", "check_date").orderBy(
        F.asc_nulls_first("priority"), F.asc_nulls_first("findings_group"), F.asc_nulls_first(sampled_wait),
        F.asc_nulls_first("finding"), F.asc_nulls_first("database_name"), F.asc_nulls_first("details"),
        F.asc_nulls_first("check_id"), F.asc_nulls_first("subject"))


def rank_findings(findings: DataFrame) -> DataFrame:
    """Number findings 1.. per capture in report order."""
    if "suite" not in findings.columns:
        findings = findings.withColumn("suite", F.lit("audit"))
    return findings.withColumn("report_order", F.row_number().over(report_order_window()).cast("int"))


def summarize_findings(findings: DataFrame) -> DataFrame:
    """One row per (group, title, priority) per capture: the first in report order, with
    ' (n)' appended to the title when it repeats."""
    ranked = rank_findings(findings)
    g = Window.partitionBy("server_name", "check_date", "findings_group", "finding", "priority")
    out = (ranked.withColumn("n", F.count(F.lit(1)).over(g))
           .withColumn("_first", F.row_number().over(g.orderBy("report_order")))
           .where(F.col("_first") == 1))
    title = F.when(F.col("n") > 1, F.concat(F.col("finding"), F.lit(" ("), F.col("n").cast("string"), F.lit(")"))) \
        .otherwise(F.col("finding"))
    return out.withColumn("finding", title).select(*SUITED_FINDING_COLUMNS, "n")


def count_findings(findings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Findings per server, with 0 for a server that has none."""
    servers = snapshots.select("server_name").distinct()
    counts = findings.groupBy("server_name").agg(F.count(F.lit(1)).alias("findings"))
    return servers.join(counts, "server_name", "left").select(
        "server_name", F.coalesce("findings", F.lit(0)).cast("long").alias("findings"))


NULL_TEXT = "(N/A)"
FIELD_SEPARATOR = chr(31)


def format_delimited(findings: DataFrame, sep: str = ",") -> DataFrame:
    """One text line per finding: priority, check id, group, title, database and details."""
    ranked = rank_findings(findings)
    fields = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)) for c in
              ("priority", "check_id", "findings_group", "finding", "database_name", "details")]
    return ranked.select("server_name", "check_date", "report_order", F.concat_ws(sep, *fields).alias("line"))


def format_markdown(findings: DataFrame) -> DataFrame:
    """One Markdown document per capture: a heading when priority or group changes, a bullet per
    title, and repeated titles' details as sub-bullets. Security findings and priorities 0 and
    255 are left out. A capture's findings are bounded, so gathering them into one row is safe."""
    f = findings.where((F.coalesce(F.col("findings_group"), F.lit("")) != "Security")
                       & ~F.col("priority").isin(0, 255))
    ranked = rank_findings(f)
    w = Window.partitionBy("server_name", "check_date").orderBy("report_order")
    prev_p, prev_g, prev_t = (F.lag(c).over(w) for c in ("priority", "findings_group", "finding"))
    new_head = ~(prev_p.eqNullSafe(F.col("priority")) & prev_g.eqNullSafe(F.col("findings_group")))
    new_title = new_head | ~prev_t.eqNullSafe(F.col("finding"))
    head = F.when(new_head, F.concat(F.lit("\n**Priority "), F.col("priority").cast("string"), F.lit(": "),
                                     F.coalesce("findings_group", F.lit("")), F.lit("**:\n"))).otherwise(F.lit(""))
    bullet = F.when(new_title, F.concat(F.lit("- "), F.coalesce("finding", F.lit("")), F.lit("\n"))).otherwise(F.lit(""))
    detail = F.concat(F.lit("    * "), F.concat_ws(" - ", F.col("database_name"), F.col("details")), F.lit("\n"))
    lines = ranked.select("server_name", "check_date", "report_order", F.concat(head, bullet, detail).alias("_l"))
    return lines.groupBy("server_name", "check_date").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("report_order", "_l"))), lambda x: x["_l"]), "")
        .alias("markdown"))


def recommend_query_metric(findings: DataFrame) -> DataFrame:
    """Which query metric to inspect next, per capture with findings: the metric of the largest
    poison wait, memory grants when memory is idle, compilations when they dominate, else the
    metric of the top wait.

    One aggregation per capture: the largest wait of a check is the `min_by` over the key
    (no seconds last, most seconds first, then wait name), so the findings are read once.
    """
    def top_subject(check_id: int) -> Column:
        key = F.struct(F.col("details_int").isNull(), -F.col("details_int"), F.col("subject"))
        return F.min_by("subject", F.when(F.col("check_id") == check_id, key))

    j = findings.groupBy("server_name", "check_date").agg(
        top_subject(30).alias("_poison_wait"), top_subject(6).alias("_top_wait"),
        F.max((F.col("check_id") == 34).cast("int")).alias("_mem"),
        F.max(F.col("check_id").isin(15, 16).cast("int")).alias("_comp"))
    metric = F.coalesce(poison_metric_of_wait(F.col("_poison_wait")), F.when(F.col("_mem") == 1, F.lit("memory grant")),
                        F.when(F.col("_comp") == 1, F.lit("compilations")), top_metric_of_wait(F.col("_top_wait")))
    return j.select("server_name", "check_date", metric.alias("metric"))


def findings_as_of(findings: DataFrame, probes: DataFrame, minutes: int = 15) -> DataFrame:
    """All findings within `minutes` either side of each probe time, for the probe's server.

    A band join, planned as an equi-join on (server, time bucket): each probe is exploded into
    the few buckets of width `minutes` that its band touches, so no server-wide nested loop runs.
    """
    width = minutes * 60
    bucket = F.floor(F.unix_seconds("check_date") / width)
    f = findings.withColumn("_b", bucket)
    lo = F.floor((F.unix_seconds("probe_time") - width) / width)
    hi = F.floor((F.unix_seconds("probe_time") + width) / width)
    p = probes.select("server_name", "probe_time").withColumn("_b", F.explode(F.sequence(lo, hi)))
    j = f.join(p, ["server_name", "_b"]).where(
        F.col("check_date").between(F.col("probe_time") - F.make_interval(mins=F.lit(minutes)),
                                    F.col("probe_time") + F.make_interval(mins=F.lit(minutes))))
    return j.select(*findings.columns, "probe_time")


MESSAGE_SCHEMA = ("server_name string, check_date timestamp, message string, check_id int, priority int, "
                  "findings_group string")


def log_messages(snapshots: DataFrame, messages: DataFrame) -> DataFrame:
    """Operator annotations as findings: check 38, priority 1 and group 'Logged Message' unless
    given; the supplied date, else the server's latest snapshot."""
    latest = snapshots.groupBy("server_name").agg(F.max("check_date").alias("_latest"))
    m = messages.join(latest, "server_name", "left")
    return m.select(
        "server_name", F.coalesce("check_date", "_latest").alias("check_date"),
        F.coalesce(F.col("check_id"), F.lit(38)).cast("int").alias("check_id"),
        F.coalesce(F.col("priority"), F.lit(1)).cast("int").alias("priority"),
        F.coalesce(F.col("findings_group"), F.lit("Logged Message")).alias("findings_group"),
        F.col("message").alias("finding"),
        *[F.lit(None).cast(t).alias(c) for c, t in
          [("database_name", "string"), ("subject", "string"), ("details", "string"), ("details_int", "long")]],
        F.lit("sampled").alias("suite"))

