"""Wait analytics: categories, lifetime rankings, capture-pair deltas and wait findings.

Lifetime figures (top waits, pareto, significant waits) are computed per capture: every window is
partitioned by (server_name, check_date), so work spreads across captures even when one server
dominates. Delta figures go through `pairs.pair_captures`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import lookups
from ..functions.core import idiv, minutes_crossed, ratio, seconds_crossed
from ..functions.findings import to_findings, union_findings
from .pairs import adjacent_captures, dedup_for_pairing, pair_captures

WAIT_KEY = ["server_name", "check_date", "wait_type"]


# ----------------------------------------------------------------------------------------------
# Categories
# ----------------------------------------------------------------------------------------------

def wait_category_expr(wait_type: Column | str = "wait_type") -> Column:
    """The category rules as one CASE expression: no join, stays inside generated code."""
    c = F.col(wait_type) if isinstance(wait_type, str) else wait_type
    listed: dict[str, list[str]] = {}
    families = F.lit("Other")
    for kind, pattern, category in reversed(lookups.wait_category_rules()):
        if kind == "exact":
            listed.setdefault(category, []).append(pattern)
        else:
            families = F.when(c.startswith(pattern), category).otherwise(families)
    expr = families
    for category, names in listed.items():
        expr = F.when(c.isin(names), category).otherwise(expr)
    return expr


def ignorable_expr(wait_type: Column | str = "wait_type") -> Column:
    c = F.col(wait_type) if isinstance(wait_type, str) else wait_type
    return F.coalesce(c.isin(lookups.IGNORABLE_WAITS), F.lit(False))


def with_category(df: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """Add wait_category and is_ignorable.

    `categories` (wait_type, wait_category, is_ignorable) replaces the built-in rules.
    """
    if categories is None:
        return df.withColumn("wait_category", wait_category_expr()).withColumn("is_ignorable", ignorable_expr())
    cats = categories.select("wait_type", "wait_category", "is_ignorable")
    return (df.join(cats, "wait_type", "left")
            .withColumn("wait_category", F.coalesce("wait_category", F.lit("Other")))
            .withColumn("is_ignorable", F.coalesce("is_ignorable", F.lit(False))))


def categorize_waits(waits: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """Every landed wait row once, with its category and ignorable flag."""
    rows = waits.select(*WAIT_KEY, "waiting_tasks_count", "wait_time_ms", "signal_wait_time_ms") \
        .dropDuplicates(WAIT_KEY)
    return with_category(rows, categories).select(
        *WAIT_KEY, "wait_category", "is_ignorable", "waiting_tasks_count", "wait_time_ms", "signal_wait_time_ms")


# ----------------------------------------------------------------------------------------------
# Lifetime rankings, per capture
# ----------------------------------------------------------------------------------------------

def _lifetime(waits: DataFrame, ignored: list[str]) -> DataFrame:
    return (waits.where(~F.col("wait_type").isin(ignored))
            .select(*WAIT_KEY, "waiting_tasks_count", "wait_time_ms", "signal_wait_time_ms")
            .dropDuplicates(WAIT_KEY))


def top_waits(waits: DataFrame, n: int = 25, ignore: list[str] | None = None) -> DataFrame:
    """Per capture, the n largest lifetime waits with share of waiting time and mean ms per task."""
    rows = _lifetime(waits, ignore if ignore is not None else lookups.TOP_WAITS_IGNORED)
    cap = Window.partitionBy("server_name", "check_date")
    ranked = rows.withColumn("wait_rank", F.row_number().over(cap.orderBy(F.desc("wait_time_ms"), "wait_type")))
    total = F.sum("wait_time_ms").over(cap)
    return (ranked.withColumn("_total", total).where(F.col("wait_rank") <= n).select(
        "server_name", "check_date", F.col("wait_rank").cast("int"), "wait_type", "wait_time_ms",
        ratio(F.col("wait_time_ms") * 100, "_total", 1, 12).alias("pct_wait_time"),
        "waiting_tasks_count",
        F.coalesce(ratio("wait_time_ms", "waiting_tasks_count", 1, 12), F.lit(0).cast("decimal(12,1)"))
        .alias("avg_wait_ms")))


def _pareto_keep(value: str, partition: list[str], order: list, pct) -> tuple[Column, Column]:
    """(wait_rank, keep) for a pareto cut: keep while the share of strictly higher ranks < pct.

    The comparison is done in exact integers: 100 * preceding < pct * total.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    preceding = F.coalesce(F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum(value).over(Window.partitionBy(*partition))
    rank = F.row_number().over(w)
    keep = (rank == 1) | (preceding.cast("decimal(38,0)") * 100 < F.lit(pct).cast("decimal(38,4)") * total)
    return rank, keep


def wait_pareto(waits: DataFrame, pct: float = 95, ignore: list[str] | None = None) -> DataFrame:
    """Per capture, the lifetime waits that make up `pct`% of waiting time."""
    rows = _lifetime(waits, ignore if ignore is not None else lookups.PARETO_IGNORED)
    part = ["server_name", "check_date"]
    rank, keep = _pareto_keep("wait_time_ms", part, [F.desc("wait_time_ms"), "wait_type"], pct)
    total = F.sum("wait_time_ms").over(Window.partitionBy(*part))
    ranked = rows.withColumn("wait_rank", rank).withColumn("_keep", keep).withColumn("_total", total)
    resource = F.col("wait_time_ms") - F.col("signal_wait_time_ms")

    def ms_per_task(c):
        return ratio(c, F.col("waiting_tasks_count") * 1000, 4, 14)

    return ranked.where("_keep").select(
        "server_name", "check_date", F.col("wait_rank").cast("int"), "wait_type",
        ratio("wait_time_ms", F.lit(1000), 2, 14).alias("wait_s"),
        ratio(resource, F.lit(1000), 2, 14).alias("resource_s"),
        ratio("signal_wait_time_ms", F.lit(1000), 2, 14).alias("signal_s"),
        F.col("waiting_tasks_count").alias("wait_count"),
        ratio(F.col("wait_time_ms") * 100, "_total", 2, 5).alias("percentage"),
        ms_per_task("wait_time_ms").alias("avg_wait_s"),
        ms_per_task(resource).alias("avg_res_s"),
        ms_per_task("signal_wait_time_ms").alias("avg_sig_s"),
    )


def top_wait_history(waits: DataFrame, as_of=None, days: int = 30, pct: float = 95) -> DataFrame:
    """For each capture in the last `days` days, the top wait as the pareto history stores it."""
    pareto = wait_pareto(waits, pct)
    as_of_col = F.lit(as_of).cast("timestamp") if as_of is not None else \
        waits.agg(F.max("check_date")).scalar()
    return (pareto.where((F.col("wait_rank") == 1)
                         & (F.col("check_date") > as_of_col - F.make_interval(days=F.lit(days))))
            .select("server_name", "check_date", "wait_type", "percentage", "wait_s", "wait_count", "avg_wait_s"))


def wait_observation_period(waits: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per capture, how long lifetime waits have been accumulating.

    Uptime counts from service start. When the largest always-running background wait is well
    below the uptime, wait statistics were cleared since start-up, and that wait's total is the
    observation period instead.
    """
    snaps = snapshots.select("server_name", "check_date", "start_time").dropDuplicates(["server_name", "check_date"])
    caps = waits.select("server_name", "check_date").distinct().join(snaps, ["server_name", "check_date"])
    sleepers = (waits.where(F.col("wait_type").isin(lookups.ALWAYS_RUNNING_WAITS))
                .groupBy("server_name", "check_date").agg(F.max("wait_time_ms").alias("top_sleeper_ms")))
    uptime = minutes_crossed("start_time", "check_date") * 60000
    out = caps.join(sleepers, ["server_name", "check_date"], "left").withColumn("uptime_ms", uptime)
    cleared = F.coalesce(F.col("uptime_ms") * 9 > F.col("top_sleeper_ms") * 10, F.lit(False))
    return out.select(
        "server_name", "check_date", "uptime_ms", "top_sleeper_ms", cleared.alias("counters_cleared"),
        F.when(cleared, F.greatest("top_sleeper_ms", F.lit(1))).otherwise(F.col("uptime_ms")).alias("period_ms"))


def significant_waits(waits: DataFrame, snapshots: DataFrame, n: int = 9) -> DataFrame:
    """Per capture, up to n lifetime waits that are large against the observation period."""
    period = wait_observation_period(waits, snapshots)
    sched = snapshots.select("server_name", "check_date", "scheduler_count").dropDuplicates(["server_name", "check_date"])
    rows = (_lifetime(waits, lookups.AUDIT_IGNORED)
            .join(period.select("server_name", "check_date", "period_ms"), ["server_name", "check_date"])
            .join(sched, ["server_name", "check_date"], "left")
            .where((F.col("waiting_tasks_count") > 0)
                   & (F.col("wait_time_ms") * 10 > F.col("period_ms") * F.col("scheduler_count"))))
    cap = Window.partitionBy("server_name", "check_date")
    ranked = (rows.withColumn("wait_rank", F.row_number().over(cap.orderBy(F.desc("wait_time_ms"), "wait_type")))
              .withColumn("_sig", F.sum("signal_wait_time_ms").over(cap))
              .withColumn("_all", F.sum("wait_time_ms").over(cap)))
    return ranked.where(F.col("wait_rank") <= n).select(
        "server_name", "check_date", F.col("wait_rank").cast("int"), "wait_type",
        ratio("wait_time_ms", F.lit(3600000), 1, 18).alias("wait_hours"),
        ratio(F.col("wait_time_ms") * 60, "period_ms", 1, 18).alias("minutes_per_hour"),
        ratio(F.col("_sig") * 100, "_all", 1, 5).alias("signal_pct_of_all"),
        "waiting_tasks_count",
        ratio("wait_time_ms", "waiting_tasks_count", 1, 18).alias("avg_ms"))


# ----------------------------------------------------------------------------------------------
# Capture pairs
# ----------------------------------------------------------------------------------------------

def _wait_rows(waits: DataFrame) -> DataFrame:
    rows = waits.select(*WAIT_KEY, "waiting_tasks_count", "wait_time_ms", "signal_wait_time_ms")
    return dedup_for_pairing(rows, ["wait_type"])


def sample_pairs(waits: DataFrame, snapshots: DataFrame | None = None, since_startup: bool = False) -> DataFrame:
    """Each wait row next to the same wait in the server's previous capture (or start-up)."""
    cols = ["server_name", "check_date", "previous_check_date", "wait_type", "prev_wait_ms", "wait_ms",
            "delta_wait_ms", "delta_tasks", "delta_signal_ms", "secs"]
    if since_startup:
        snaps = snapshots.select("server_name", "check_date", "start_time") \
            .dropDuplicates(["server_name", "check_date"])
        rows = waits.select(*WAIT_KEY, "waiting_tasks_count", "wait_time_ms", "signal_wait_time_ms") \
            .dropDuplicates(WAIT_KEY).join(snaps, ["server_name", "check_date"])
        return rows.select(
            "server_name", "check_date", F.col("start_time").alias("previous_check_date"), "wait_type",
            F.lit(0).cast("long").alias("prev_wait_ms"), F.col("wait_time_ms").alias("wait_ms"),
            F.col("wait_time_ms").alias("delta_wait_ms"), F.col("waiting_tasks_count").alias("delta_tasks"),
            F.col("signal_wait_time_ms").alias("delta_signal_ms"),
            seconds_crossed("start_time", "check_date").alias("secs"))
    paired = pair_captures(_wait_rows(waits), ["wait_type"],
                           ["wait_time_ms", "waiting_tasks_count", "signal_wait_time_ms"])
    return paired.select(
        "server_name", "check_date", "previous_check_date", "wait_type",
        F.col("prev_wait_time_ms").alias("prev_wait_ms"), F.col("wait_time_ms").alias("wait_ms"),
        (F.col("wait_time_ms") - F.col("prev_wait_time_ms")).alias("delta_wait_ms"),
        (F.col("waiting_tasks_count") - F.col("prev_waiting_tasks_count")).alias("delta_tasks"),
        (F.col("signal_wait_time_ms") - F.col("prev_signal_wait_time_ms")).alias("delta_signal_ms"),
        "secs", "minutes").select(*cols, "minutes")


def wait_deltas(waits: DataFrame, categories: DataFrame | None = None, max_minutes: int = 60) -> DataFrame:
    """Wait growth between adjacent captures of the stored history (waits with time and tasks).

    Pairs spanning less than one or more than `max_minutes` minute boundaries, and pairs whose wait
    time fell (a restart or a clear), are dropped.
    """
    kept = waits.where((F.col("wait_time_ms") > 0) & (F.col("waiting_tasks_count") > 0))
    pairs = sample_pairs(kept)
    pairs = pairs.where(F.col("minutes").between(1, max_minutes) & (F.col("delta_wait_ms") >= 0))
    pairs = with_category(pairs, categories)
    return pairs.select(
        "server_name", "check_date", "previous_check_date", "wait_type", "wait_category", "is_ignorable",
        "secs", "delta_wait_ms", (F.col("delta_wait_ms") / 60000.0).alias("wait_minutes_delta"),
        F.try_divide(F.col("delta_wait_ms") / 1000.0, F.col("secs")).alias("wait_seconds_per_second"),
        "delta_signal_ms", "delta_tasks")


def fleet_wait_pareto(waits: DataFrame, pct: float = 95, categories: DataFrame | None = None) -> DataFrame:
    """Which waits make up `pct`% of each server's waiting time over the whole history.

    Deltas are summed per (server, wait type) first (partial aggregation before the shuffle), so
    the per-server ranking window only sees one row per wait type.
    """
    deltas = wait_deltas(waits, categories).where(
        ~F.col("is_ignorable") & ~F.col("wait_type").isin(lookups.PARETO_IGNORED))
    sums = deltas.groupBy("server_name", "wait_type").agg(
        F.sum("delta_wait_ms").alias("wait_ms"), F.sum("delta_signal_ms").alias("signal_ms"),
        F.sum("delta_tasks").alias("tasks"))
    rank, keep = _pareto_keep("wait_ms", ["server_name"], [F.desc("wait_ms"), "wait_type"], pct)
    total = F.sum("wait_ms").over(Window.partitionBy("server_name"))
    ranked = sums.withColumn("wait_rank", rank).withColumn("_keep", keep).withColumn("_total", total)
    return ranked.where("_keep").select(
        "server_name", F.col("wait_rank").cast("int"), "wait_type",
        ratio("wait_ms", F.lit(1000), 2, 18).alias("wait_s"),
        ratio("signal_ms", F.lit(1000), 2, 18).alias("signal_s"),
        "tasks",
        ratio(F.col("wait_ms") * 100, "_total", 2, 5).alias("percentage"),
        ratio("wait_ms", "tasks", 2, 18).alias("avg_wait_ms"))


def wait_sample_report(waits: DataFrame, snapshots: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """Per capture pair, the waits that grew, scaled per core and per second."""
    pairs = sample_pairs(waits).where((F.col("delta_tasks") > 0) & (F.col("delta_wait_ms") > 0))
    cores = snapshots.select("server_name", "check_date", "scheduler_count").dropDuplicates(["server_name", "check_date"])
    pairs = with_category(pairs.join(cores, ["server_name", "check_date"], "left"), categories)
    wait_s = ratio("delta_wait_ms", F.lit(1000), 1, 12)
    signal_s = ratio("delta_signal_ms", F.lit(1000), 1, 12)
    per_core = F.when(F.col("secs") > 0, ratio("delta_wait_ms", F.col("scheduler_count") * F.col("secs") * 1000, 1, 18))
    return (pairs.withColumn("wait_s", wait_s).withColumn("signal_s", signal_s).select(
        "server_name", "check_date", "previous_check_date", "wait_type", "wait_category", "wait_s",
        per_core.alias("per_core_per_second"), "signal_s",
        F.when(F.col("signal_s").isNull(), None).when(F.col("wait_s") == 0, F.lit(0).cast("decimal(4,1)"))
        .otherwise(ratio(F.col("signal_s") * 100, "wait_s", 1, 4)).alias("signal_pct"),
        F.col("delta_tasks").alias("waits"),
        ratio("delta_wait_ms", "delta_tasks", 1, 12).alias("avg_ms_per_wait")))


def capture_gaps(waits: DataFrame, max_minutes: int = 60) -> DataFrame:
    """Collector outages: adjacent wait captures further apart than the pairing limit."""
    caps = adjacent_captures(waits).where(F.col("previous_check_date").isNotNull())
    gap = minutes_crossed("previous_check_date", "check_date")
    return caps.where(gap > max_minutes).select(
        "server_name", F.col("previous_check_date").alias("gap_start"), F.col("check_date").alias("gap_end"),
        gap.alias("gap_minutes"))


def wait_category_trend(waits: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """Hourly waiting time per server and wait category, from adjacent-capture deltas.

    A delta counts in the hour of its later capture; ignorable waits are left out. Deltas are summed
    per (server, hour, category) with partial aggregation before the shuffle, so the share window
    only sees one row per category and hour.
    """
    d = wait_deltas(waits, categories).where(~F.col("is_ignorable"))
    g = d.groupBy("server_name", F.date_trunc("hour", "check_date").alias("hour"), "wait_category").agg(
        F.sum("delta_wait_ms").alias("wait_ms"), F.sum("delta_signal_ms").alias("signal_ms"),
        F.sum("delta_tasks").alias("tasks"))
    total = F.sum("wait_ms").over(Window.partitionBy("server_name", "hour"))
    return g.select("server_name", "hour", "wait_category", "wait_ms", "signal_ms", "tasks",
                    F.try_divide(F.col("wait_ms") * 100.0, total).alias("pct_of_hour"))


def wait_attribution(waits: DataFrame, requests: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """Every day's waiting time spread over the logins, programs and databases that were seen waiting.

    A wait type's time on a server and day is shared equally among the requests seen in that wait. Where none was seen, it stays in
    one row without a culprit, so the shares always add up to the whole. Requests are counted per culprit before
    they meet the waits, so a wait that very many requests share costs a few rows.
    """
    day, wait = F.to_date("check_date").alias("day"), ["server_name", "day", "wait_type"]
    sums = (wait_deltas(waits, categories).where(~F.col("is_ignorable")).groupBy("server_name", day, "wait_type")
            .agg(F.sum("delta_wait_ms").alias("all_ms")).where("all_ms > 0")
            .withColumn("day_ms", F.sum("all_ms").over(Window.partitionBy("server_name", "day"))))
    who = ["login_name", "program_name", "database_id"]
    seen = (requests.where(F.col("wait_type").isNotNull()).dropDuplicates().groupBy("server_name", day, "wait_type", *who)
            .agg(F.count(F.lit(1)).alias("sightings")))
    everyone = seen.groupBy(*wait).agg(F.sum("sightings").alias("all_sightings"))
    share = F.coalesce(F.col("all_ms") * F.col("sightings") / F.col("all_sightings"), F.col("all_ms").cast("double"))
    return (sums.join(everyone, wait, "left").join(seen, wait, "left").withColumn("wait_ms", share)
            .select(*wait, *who, F.coalesce("sightings", F.lit(0)).alias("sightings"), "wait_ms",
                    (F.col("wait_ms") * 100 / F.col("day_ms")).alias("pct")))


def fleet_bottleneck_ranking(waits: DataFrame, snapshots: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """Rank servers by waiting time per core per second, naming each one's dominant wait category."""
    deltas = wait_deltas(waits, categories).where(~F.col("is_ignorable"))
    per_server = deltas.groupBy("server_name").agg(F.sum("delta_wait_ms").alias("wait_ms"))
    covered = (deltas.select("server_name", "check_date", "previous_check_date", "secs").distinct()
               .groupBy("server_name").agg(F.sum("secs").alias("covered_secs")))
    by_cat = deltas.groupBy("server_name", "wait_category").agg(F.sum("delta_wait_ms").alias("cat_ms"))
    top_cat = (by_cat.withColumn("_r", F.row_number().over(
        Window.partitionBy("server_name").orderBy(F.desc("cat_ms"), "wait_category")))
        .where("_r = 1").select("server_name", F.col("wait_category").alias("top_category")))
    cores = (snapshots.groupBy("server_name")
             .agg(F.max_by("scheduler_count", "check_date").alias("cores")))
    out = per_server.join(covered, "server_name").join(top_cat, "server_name", "left").join(cores, "server_name", "left")
    rate = F.when((F.col("covered_secs") > 0) & (F.col("cores") > 0),
                  F.col("wait_ms") / 1000.0 / F.col("cores") / F.col("covered_secs"))
    out = out.withColumn("wait_per_core_sec", rate)
    # One row per server: the global ranking sorts a table the size of the fleet, not of the data.
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("wait_per_core_sec"), "server_name"))
    return out.select("server_name", rank.cast("int").alias("server_rank"), "wait_per_core_sec", "top_category",
                      "wait_ms", "covered_secs")


# ----------------------------------------------------------------------------------------------
# Findings and the sampled-pass snapshot
# ----------------------------------------------------------------------------------------------

def wait_findings(waits: DataFrame, categories: DataFrame | None = None, n: int = 10) -> DataFrame:
    """Dominant waits of each sample (check 6) and poison waits (check 30)."""
    pairs = with_category(sample_pairs(waits), categories).where(~F.col("is_ignorable"))
    dominant = pairs.where(F.col("delta_wait_ms") > F.col("secs") * 500)
    dominant = dominant.withColumn("_r", F.row_number().over(
        Window.partitionBy("server_name", "check_date").orderBy(F.desc("delta_wait_ms"), "wait_type"))).where(F.col("_r") <= n)
    seconds = idiv("delta_wait_ms", F.lit(1000))
    f6 = to_findings(dominant, 6, 200, "Wait Statistics", F.col("wait_type"), subject=F.col("wait_type"),
                     details=F.concat(seconds.cast("string"), F.lit(" s of waiting in "), F.col("secs").cast("string"),
                                      F.lit(" s sampled")),
                     details_int=seconds)
    poison = pairs.where(F.col("wait_type").isin(lookups.POISON_WAITS) & (F.col("delta_wait_ms") > 1000))
    f30 = to_findings(poison, 30, 10, "Server Performance", F.concat(F.lit("Poison wait: "), F.col("wait_type")),
                      subject=F.col("wait_type"),
                      details=F.concat(seconds.cast("string"), F.lit(" s of a wait that starves the server")),
                      details_int=seconds)
    return union_findings([f6, f30])


def wait_snapshot(waits: DataFrame, requests: DataFrame, seconds: int = 5, closing: bool = True,
                  categories: DataFrame | None = None) -> DataFrame:
    """Finished wait totals of a capture plus the waits still in flight on user sessions.

    A task waiting at least `seconds` seconds adds its wait beyond the sample length, and one task
    when this is the closing pass of a sample of non-zero length.
    """
    done = with_category(waits.select(*WAIT_KEY, "waiting_tasks_count", "wait_time_ms", "signal_wait_time_ms")
                         .dropDuplicates(WAIT_KEY), categories).where(~F.col("is_ignorable"))
    inflight = (requests.where((F.col("session_id") > 50) & F.col("wait_type").isNotNull()
                               & (F.col("wait_duration_ms") >= seconds * 1000))
                .dropDuplicates()
                .groupBy("server_name", "check_date", "wait_type", "session_id")
                .agg(F.sum("wait_duration_ms").alias("_ms")))
    inflight = with_category(inflight, categories).where(~F.col("is_ignorable")).select(
        *WAIT_KEY, F.lit(1 if closing and seconds > 0 else 0).cast("long").alias("waiting_tasks_count"),
        (F.col("_ms") - seconds * 1000).alias("wait_time_ms"), F.lit(0).cast("long").alias("signal_wait_time_ms"))
    both = done.select(*WAIT_KEY, "waiting_tasks_count", "wait_time_ms", "signal_wait_time_ms").unionByName(inflight)
    return both.groupBy(*WAIT_KEY).agg(
        F.sum("waiting_tasks_count").alias("waiting_tasks_count"), F.sum("wait_time_ms").alias("wait_time_ms"),
        F.sum("signal_wait_time_ms").alias("signal_wait_time_ms"))


def top_metric_of_wait(wait_type: Column) -> Column:
    expr = None
    for kind, pattern, metric in lookups.TOP_WAIT_METRIC:
        cond = (wait_type == pattern) if kind == "exact" else wait_type.startswith(pattern)
        expr = F.when(cond, metric) if expr is None else expr.when(cond, metric)
    return expr


def poison_metric_of_wait(wait_type: Column) -> Column:
    expr = None
    for name, metric in lookups.POISON_WAIT_METRIC.items():
        expr = F.when(wait_type == name, metric) if expr is None else expr.when(wait_type == name, metric)
    return expr



# ----------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests: adjacency by capture rank and a self-join instead of lag.
# ----------------------------------------------------------------------------------------------

def _sql_list(names) -> str:
    return ", ".join("'" + n.replace("'", "''") + "'" for n in names)


def _category_case_sql(column: str = "wait_type") -> str:
    arms = []
    for kind, pattern, category in lookups.wait_category_rules():
        test = f"{column} = '{pattern}'" if kind == "exact" else f"starts_with({column}, '{pattern}')"
        arms.append(f"WHEN {test} THEN '{category}'")
    return "CASE " + " ".join(arms) + " ELSE 'Other' END"


FLEET_WAIT_PARETO_SQL = f"""
WITH w AS (
  SELECT DISTINCT server_name, check_date, wait_type, waiting_tasks_count, wait_time_ms, signal_wait_time_ms
  FROM wait_samples WHERE wait_time_ms > 0 AND waiting_tasks_count > 0),
caps AS (
  SELECT server_name, check_date, dense_rank() OVER (PARTITION BY server_name ORDER BY check_date) AS rk
  FROM (SELECT DISTINCT server_name, check_date FROM w)),
wr AS (SELECT w.*, caps.rk FROM w JOIN caps USING (server_name, check_date)),
d AS (
  SELECT c.server_name, c.wait_type,
         c.wait_time_ms - p.wait_time_ms AS dw,
         c.signal_wait_time_ms - p.signal_wait_time_ms AS ds,
         c.waiting_tasks_count - p.waiting_tasks_count AS dt,
         (epoch(date_trunc('minute', c.check_date)) - epoch(date_trunc('minute', p.check_date))) / 60 AS mins
  FROM wr c JOIN wr p ON c.server_name = p.server_name AND c.wait_type = p.wait_type AND c.rk = p.rk + 1),
s AS (
  SELECT server_name, wait_type, sum(dw) AS wait_ms, sum(ds) AS signal_ms, sum(dt) AS tasks
  FROM d
  WHERE mins BETWEEN 1 AND 60 AND dw >= 0
    AND wait_type NOT IN ({_sql_list(lookups.IGNORABLE_WAITS)})
    AND wait_type NOT IN ({_sql_list(lookups.PARETO_IGNORED)})
  GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY server_name ORDER BY wait_ms DESC, wait_type) AS wait_rank,
         sum(wait_ms) OVER (PARTITION BY server_name) AS total
  FROM s),
k AS (
  SELECT a.server_name, a.wait_rank, a.wait_type, a.wait_ms, a.signal_ms, a.tasks, a.total,
         coalesce(sum(b.wait_ms), 0) AS preceding
  FROM r a LEFT JOIN r b ON a.server_name = b.server_name AND b.wait_rank < a.wait_rank
  GROUP BY ALL)
SELECT server_name, CAST(wait_rank AS INTEGER) AS wait_rank, wait_type,
       round(wait_ms / 1000.0, 2) AS wait_s, round(signal_ms / 1000.0, 2) AS signal_s,
       CAST(tasks AS BIGINT) AS tasks,
       round(100.0 * wait_ms / nullif(total, 0), 2) AS percentage,
       CASE WHEN tasks <> 0 THEN round(wait_ms / tasks, 2) END AS avg_wait_ms
FROM k
WHERE wait_rank = 1 OR 100 * preceding < 95 * total
"""
