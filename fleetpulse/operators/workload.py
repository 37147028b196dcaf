"""Query workload analytics over logged per-statement statistics (no SQL is parsed or planned).

A statement is identified by its batch handle, plan handle and byte offsets; cumulative totals
are differenced between adjacent query captures of the same server.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.core import idiv, minutes_crossed, ratio
from ..functions.findings import rule_findings, text, to_findings, union_findings
from .audit import admin_command_forms
from .pairs import dedup_for_pairing, last_before, latest_capture, pair_captures

STATEMENT = ["sql_handle", "plan_handle", "statement_start_offset"]
MATCH = ["sql_handle", "plan_handle", "statement_start_offset", "statement_end_offset", "plan_generation_num"]
METRICS = {"cpu": "total_worker_time", "reads": "total_logical_reads", "executions": "execution_count",
           "duration": "total_elapsed_time"}
#: What a capture pair's statements are compared by, and the total each comes from.
DELTAS = {"delta_executions": "execution_count", "delta_elapsed_us": "total_elapsed_time",
          "delta_reads": "total_logical_reads", "delta_cpu_us": "total_worker_time"}
QS_KEY = ["server_name", "check_date", *STATEMENT]


def _dedup(qs: DataFrame) -> DataFrame:
    """One row per statement identity and capture: the one with the latest plan generation."""
    w = Window.partitionBy(*QS_KEY).orderBy(F.desc("plan_generation_num"))
    return qs.withColumn("_g", F.row_number().over(w)).where(F.col("_g") == 1).drop("_g")


def filter_workload(qs: DataFrame, selector: str = "USER") -> DataFrame:
    """Statistics of user databases (selector starting with USER) or of listed database ids."""
    cols = ["server_name", "check_date", "sql_handle", "plan_handle", "statement_start_offset",
            "statement_end_offset", "plan_generation_num", "database_id", "execution_count", "total_worker_time"]
    if selector.strip().upper().startswith("USER"):
        cond = F.col("database_id") > 4
    else:
        ids = []
        for piece in selector.split(","):
            try:
                ids.append(int(piece.strip()))
            except ValueError:
                continue
        cond = F.col("database_id").isin(ids) if ids else F.lit(False)
    return qs.where(cond & F.col("database_id").isNotNull()).select(*cols).distinct()


def query_pairs(qs: DataFrame) -> DataFrame:
    """Matched statements of each query capture and the server's previous one, with deltas."""
    rows = dedup_for_pairing(qs.select("server_name", "check_date", *MATCH, *DELTAS.values()), MATCH)
    p = pair_captures(rows, MATCH, list(DELTAS.values()))
    return p.select("*", *[(F.col(c) - F.col(f"prev_{c}")).alias(name) for name, c in DELTAS.items()])


def cache_changes(qs: DataFrame) -> DataFrame:
    """How much the totals of a server's whole plan cache changed since its previous query capture.

    Every statement counts, also one that entered or left the cache in between.
    """
    rows = qs.select("server_name", "check_date", *MATCH, *DELTAS.values()).dropDuplicates(["server_name", "check_date", *MATCH])
    totals = rows.groupBy("server_name", "check_date").agg(*[F.sum(c).alias(c) for c in DELTAS.values()])
    w = Window.partitionBy("server_name").orderBy("check_date")
    return totals.select("server_name", "check_date", *[(F.col(c) - F.lag(c).over(w)).alias(name) for name, c in DELTAS.items()])


def score_queries(qs: DataFrame, n: int = 10) -> DataFrame:
    """Points for each statement of a capture pair: one per top-n list it enters."""
    p = query_pairs(qs)
    elapsed = F.col("delta_elapsed_us") > 1000000
    reads = F.col("delta_reads") > 1000
    cpu = F.col("delta_cpu_us") > 1000000
    execs = (F.col("delta_executions") > 0) & (elapsed | reads | cpu)
    part = Window.partitionBy("server_name", "check_date")
    points = None
    for cond, metric in [(elapsed, "delta_elapsed_us"), (reads, "delta_reads"), (cpu, "delta_cpu_us"),
                         (execs, "delta_executions")]:
        rank = F.row_number().over(part.orderBy(cond.desc(), F.desc(metric), *STATEMENT))
        hit = (cond & (rank <= n)).cast("int")
        points = hit if points is None else points + hit
    out = p.withColumn("points", points.cast("int")).where(F.col("points") > 0)
    return out.select("server_name", "check_date", "sql_handle", "plan_handle", "statement_start_offset",
                      "statement_end_offset", "delta_executions", "delta_elapsed_us", "delta_reads", "delta_cpu_us",
                      "points")


def workload_hourly(qs: DataFrame) -> DataFrame:
    """Hourly work added between adjacent query captures; a fall (reset or new plan) counts 0."""
    p = query_pairs(qs)

    def pos(c):
        return F.greatest(F.col(c), F.lit(0))

    return p.groupBy("server_name", F.date_trunc("hour", "check_date").alias("hour")).agg(
        F.sum(pos("delta_executions")).alias("executions"), F.sum(pos("delta_cpu_us")).alias("cpu_us"),
        F.sum(pos("delta_elapsed_us")).alias("elapsed_us"), F.sum(pos("delta_reads")).alias("logical_reads"),
        F.count(F.when(F.col("delta_executions") > 0, 1)).alias("statements"))


def _top_ranked(qs: DataFrame, metric: str | None = None, n: int = 20) -> DataFrame:
    rows = _dedup(qs)
    chosen = list(METRICS) if metric is None else [metric]
    part = Window.partitionBy("server_name", "check_date")
    ranked = rows
    for m in chosen:
        ranked = ranked.withColumn(f"_rank_{m}", F.row_number().over(part.orderBy(F.desc(METRICS[m]), *STATEMENT)))
    in_top = F.array_compact(F.array(*[F.when(F.col(f"_rank_{m}") <= n, F.lit(m)) for m in chosen]))
    ranked = ranked.withColumn("in_top", in_top).where(F.size("in_top") > 0)
    return ranked


def top_queries(qs: DataFrame, metric: str | None = None, n: int = 20) -> DataFrame:
    """Per capture, statements in the top n by CPU, reads, executions or duration (or one metric)."""
    return _top_ranked(qs, metric, n).select(
        "server_name", "check_date", "sql_handle", "plan_handle", "statement_start_offset", "execution_count",
        "total_worker_time", "total_logical_reads", "total_elapsed_time", "in_top")


def statement_text_expr(batch: Column, start: Column, end: Column) -> Column:
    """The statement cut from its batch by UTF-16 byte offsets, on the encoded bytes themselves.

    An offset inside a character of two code units leaves half of it, which is replaced by U+FFFD.
    """
    encoded = F.encode(batch, "UTF-16LE")
    begin = idiv(start, F.lit(2)) * 2 + 1
    length = F.when(end == -1, F.length(encoded)).otherwise((idiv(end - start, F.lit(2)) + 1) * 2)
    length = F.greatest(length, F.lit(0))
    cut = F.substring(encoded, begin, length)
    size = F.length(cut)
    replaced = F.unhex(F.lit("FDFF"))
    broken_start = F.hex(F.substring(cut, F.lit(2), F.lit(1))).between("DC", "DF")
    cut = F.when(broken_start, F.concat(replaced, F.substring(cut, F.lit(3), size))).otherwise(cut)
    broken_end = F.hex(F.substring(cut, size, F.lit(1))).between("D8", "DB")
    cut = F.when(broken_end, F.concat(F.substring(cut, F.lit(1), size - 2), replaced)).otherwise(cut)
    return F.when(batch.isNotNull(), F.decode(cut, "UTF-16LE"))


def statement_text(qs: DataFrame, exclude: str | None = None) -> DataFrame:
    """Each statement's own text and plan; rows whose batch holds `exclude` are dropped."""
    rows = qs.dropDuplicates(["server_name", "check_date", "sql_handle", "plan_handle", "statement_start_offset",
                              "statement_end_offset"])
    if exclude:
        rows = rows.where(F.col("batch_text").isNull() | ~F.col("batch_text").contains(exclude))
    return rows.select(
        "server_name", "check_date", "sql_handle", "plan_handle", "statement_start_offset", "statement_end_offset",
        statement_text_expr(F.col("batch_text"), F.col("statement_start_offset"), F.col("statement_end_offset"))
        .alias("statement"), "query_plan")


def query_cost_report(qs: DataFrame, metric: str = "cpu", n: int = 20) -> DataFrame:
    """Per capture, the n costliest statements by one metric with per-execution means and share."""
    col = METRICS[metric]
    rows = _dedup(qs)
    totals = rows.groupBy("server_name", "check_date").agg(F.sum(col).alias("_total"))
    top = _top_ranked(qs, metric, n).join(totals, ["server_name", "check_date"])

    def per_exec(c):
        return F.when(F.col("execution_count") == 0, F.lit(0).cast("long")).otherwise(idiv(c, "execution_count"))

    age = minutes_crossed("creation_time", "last_execution_time")
    return top.select(
        "server_name", "check_date", F.col(f"_rank_{metric}").cast("int").alias("cost_rank"), "sql_handle",
        "plan_handle", "statement_start_offset", "execution_count",
        per_exec("total_worker_time").alias("avg_cpu_us"), per_exec("total_elapsed_time").alias("avg_elapsed_us"),
        per_exec("total_logical_reads").alias("avg_reads"), per_exec("total_logical_writes").alias("avg_writes"),
        ratio(F.col(col) * 100, "_total", 2, 5).alias("pct_of_cache"),
        F.when(age == 0, F.lit(0).cast("long")).otherwise(idiv("execution_count", age)).alias("executions_per_minute"))


def plan_variety(qs: DataFrame, min_plans: int = 50) -> DataFrame:
    """Per capture, the query shape (hash and database) compiled into the most plans, if over
    `min_plans`."""
    g = qs.groupBy("server_name", "check_date", "query_hash", "database_id").agg(
        F.count_distinct("plan_handle").alias("plans"))
    g = g.where(F.col("plans") > min_plans)
    r = F.row_number().over(Window.partitionBy("server_name", "check_date")
                            .orderBy(F.desc("plans"), F.hex("query_hash")))
    return g.withColumn("_r", r).where("_r = 1").select("server_name", "check_date", "query_hash", "database_id",
                                                          "plans")


def distinct_query_shapes(qs: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per server and UTC day, an estimate of distinct query shapes from a mergeable HLL sketch.

    The sketch (Apache DataSketches, 2^12 buckets, about 1.6% standard error) is exact in its
    list and set modes, which cover small counts; sketches of days can be unioned for longer spans.
    """
    return (qs.where(F.col("query_hash").isNotNull())
            .groupBy("server_name", F.to_date("check_date").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("query_hash", lg_config_k)).alias("shapes")))


def query_sample_shares(qs: DataFrame, n: int = 10) -> DataFrame:
    """For scored statements: sample and lifetime figures with their share of the server's totals. The totals of a sample
    are the change of the whole cache."""
    scored = score_queries(qs, n)
    sample_tot = cache_changes(qs).withColumnsRenamed({c: f"_s_{c}" for c in DELTAS})
    rows = qs.dropDuplicates(["server_name", "check_date", *MATCH])
    life_cols = ["execution_count", "total_elapsed_time", "total_worker_time", "total_logical_reads",
                 "total_logical_writes", "total_clr_time"]
    life_tot = rows.groupBy("server_name", "check_date").agg(*[F.sum(c).alias(f"_t_{c}") for c in life_cols])
    keys = ["server_name", "check_date", "sql_handle", "plan_handle", "statement_start_offset", "statement_end_offset"]
    life = rows.select(*keys, *life_cols).dropDuplicates(keys)
    j = scored.join(life, keys, "left").join(sample_tot, ["server_name", "check_date"]) \
        .join(life_tot, ["server_name", "check_date"])

    def pct(a, b):
        return ratio(F.col(a) * 100, b, 2, 10)

    return j.select(
        *keys, "points",
        F.col("delta_executions").alias("sample_executions"), pct("delta_executions", "_s_delta_executions")
        .alias("sample_executions_pct"),
        F.col("delta_elapsed_us").alias("sample_duration_us"), pct("delta_elapsed_us", "_s_delta_elapsed_us")
        .alias("sample_duration_pct"),
        F.col("delta_cpu_us").alias("sample_cpu_us"), pct("delta_cpu_us", "_s_delta_cpu_us").alias("sample_cpu_pct"),
        F.col("delta_reads").alias("sample_reads"), pct("delta_reads", "_s_delta_reads").alias("sample_reads_pct"),
        F.col("execution_count").alias("executions"), pct("execution_count", "_t_execution_count")
        .alias("executions_pct"),
        F.col("total_elapsed_time").alias("duration_us"), pct("total_elapsed_time", "_t_total_elapsed_time")
        .alias("duration_pct"),
        F.col("total_worker_time").alias("cpu_us"), pct("total_worker_time", "_t_total_worker_time").alias("cpu_pct"),
        F.col("total_logical_reads").alias("reads"), pct("total_logical_reads", "_t_total_logical_reads")
        .alias("reads_pct"),
        pct("total_logical_writes", "_t_total_logical_writes").alias("writes_pct"),
        pct("total_clr_time", "_t_total_clr_time").alias("clr_pct"))


# ----------------------------------------------------------------------------------------------
# Plans over time
# ----------------------------------------------------------------------------------------------

def plan_change_impact(qs: DataFrame) -> DataFrame:
    """Every plan of a query shape next to the plan compiled before it, with the cost per execution of both.

    A plan's figures are its statements' latest totals, so captures in between and repeated rows don't matter. Plans that
    never ran are left out. The statements are added up before a shape's plans are put in order, so a shape with very many
    plans costs one row for each.
    """
    shape, plan = ["server_name", "database_id", "query_hash"], ["plan_handle", "creation_time"]
    costs = ["execution_count", "total_elapsed_time", "total_worker_time", "total_logical_reads"]
    last = qs.groupBy(*shape, *plan, "sql_handle", "statement_start_offset").agg(F.max(F.struct("check_date", *costs)).alias("_last"))
    totals = last.groupBy(*shape, *plan).agg(*[F.sum(f"_last.{c}").alias(c) for c in costs]).where("execution_count > 0")
    figures = {"plan_handle": F.col("plan_handle"), "executions": F.col("execution_count"),
               **{name: F.col(c) / F.col("execution_count") for name, c in
                  (("mean_elapsed_us", "total_elapsed_time"), ("mean_cpu_us", "total_worker_time"), ("mean_reads", "total_logical_reads"))}}
    in_order = Window.partitionBy(*shape).orderBy("creation_time", "plan_handle")
    both = totals.select(*shape, "creation_time", *[v.alias(k) for k, v in figures.items()]).select(
        "*", *[F.lag(k).over(in_order).alias(f"previous_{k}") for k in figures])
    return both.where(F.col("previous_executions").isNotNull()).select(
        *shape, *plan, "executions", "mean_elapsed_us", "mean_cpu_us", "mean_reads", *[f"previous_{k}" for k in figures],
        F.try_divide("mean_elapsed_us", "previous_mean_elapsed_us").alias("elapsed_ratio"))


def plan_cache_age(qs: DataFrame, trace: DataFrame, recent_minutes: int = 15) -> DataFrame:
    """Per query capture, how old the oldest cached plan is, whether the cache was erased recently, and who last cleared it."""
    captures = qs.groupBy("server_name", "check_date").agg(F.min("creation_time").alias("oldest_plan_at"))
    clears = trace.where((F.col("event_class") == 116) & (F.rtrim(admin_command_forms()[0]) == "DBCC FREEPROCCACHE")).select(
        "server_name", "start_time", "event_sequence", F.col("start_time").alias("last_clear_at"),
        F.coalesce(F.nullif("nt_user_name", F.lit("")), "login_name").alias("last_clear_by"))
    cleared = last_before(captures, "check_date", clears, "start_time", ["last_clear_at", "last_clear_by"], inclusive=True,
                          ties=["event_sequence"])
    age_us = F.unix_micros("check_date") - F.unix_micros("oldest_plan_at")
    return captures.join(cleared, ["server_name", "check_date"]).select(
        "server_name", "check_date", "oldest_plan_at", idiv(age_us, F.lit(60_000_000)).alias("age_minutes"),
        (age_us < recent_minutes * 60_000_000).alias("erased_recently"), "last_clear_at", "last_clear_by")


# ----------------------------------------------------------------------------------------------
# Findings
# ----------------------------------------------------------------------------------------------

def database_names(database_states: DataFrame) -> DataFrame:
    """(server_name, database_id, database_name) from each database's latest state row."""
    return database_states.groupBy("server_name", "database_id").agg(
        F.max_by("name", "check_date").alias("database_name"))


def query_findings(qs: DataFrame, database_states: DataFrame | None = None, n: int = 10) -> DataFrame:
    """The most expensive statements of each sample, with their text and plan (check 17)."""
    scored = score_queries(qs, n)
    keys = ["server_name", "check_date", "sql_handle", "plan_handle", "statement_start_offset", "statement_end_offset"]
    # Only the few scored statements are cut from their batches; the texts of all others stay in the scan.
    qs = qs.join(scored.select(keys), keys, "left_semi")
    texts = statement_text(qs)
    db = qs.dropDuplicates(keys).select(*keys, "database_id")
    j = scored.join(texts, keys).join(db, keys, "left").where(
        F.col("statement").isNotNull() & F.col("query_plan").isNotNull())
    if database_states is not None:
        j = j.join(database_names(database_states), ["server_name", "database_id"], "left")
    else:
        j = j.withColumn("database_name", F.lit(None).cast("string"))
    return to_findings(j, 17, 210, "Query Performance", "Expensive statement in the sample",
                       database=F.col("database_name"), subject=F.col("statement"), details_int=F.col("points"),
                       details=text("In ", F.col("points"), " of the top lists; CPU ", F.col("delta_cpu_us"),
                                    " us, reads ", F.col("delta_reads")))


# Plan text patterns, each its own check: (check id, title, patterns that must all appear).
PLAN_PATTERNS = [
    (63, "Implicit conversion feeding an index scan", ["CONVERT_IMPLICIT", 'PhysicalOp="Index Scan"']),
    (64, "Implicit conversion affects cardinality estimates",
     ['PlanAffectingConvert ConvertIssue="Cardinality Estimate" Expression="CONVERT_IMPLICIT']),
    (118, "Key lookups in an expensive plan", ['Lookup="1"']),
    (65, "Missing index in an expensive plan", ["MissingIndexGroup"]),
    (66, "Cursor in an expensive plan", ["<StmtCursor"]),
    (67, "Scalar user-defined function in an expensive plan", ["<UserDefinedFunction"]),
]


def plan_pattern_findings(qs: DataFrame, database_states: DataFrame | None = None, n: int = 20) -> DataFrame:
    """Text patterns in the plans of the most expensive statements of each server's latest capture."""
    top = _top_ranked(latest_capture(qs), None, n).where(F.col("query_plan").isNotNull())
    if database_states is not None:
        top = top.join(database_names(database_states), ["server_name", "database_id"], "left")
    else:
        top = top.withColumn("database_name", F.lit(None).cast("string"))
    plan = F.lower("query_plan")
    subject = F.concat(F.lower(F.hex("sql_handle")), F.lit(":"), F.col("statement_start_offset").cast("string"))
    rules = []
    for check, title, patterns in PLAN_PATTERNS:
        holds = reduce(Column.__and__, [plan.contains(p.lower()) for p in patterns])
        rules.append((holds, check, 120, "Execution Plans", title,
                      dict(database=F.col("database_name"), subject=subject, details=text("Top by ", F.array_join("in_top", ", ")))))
    return rule_findings(top, rules)


def plan_cache_audit(qs: DataFrame, configs: DataFrame | None = None, min_plans: int = 50) -> DataFrame:
    """Plan-cache churn and bloat at each server's latest query capture.

    125: the oldest cached plan is under 15 minutes old; 160: a query shape with more than
    `min_plans` plans; 35: more than one single-use ad hoc plan while ad hoc optimisation is off.
    """
    latest = latest_capture(qs)
    oldest = latest.groupBy("server_name", "check_date").agg(F.min("creation_time").alias("_oldest"))
    young = oldest.where(F.col("_oldest") > F.col("check_date") - F.expr("INTERVAL 15 MINUTES"))
    f125 = to_findings(young, 125, 10, "Performance", "Plan cache was recently emptied",
                       details_int=minutes_crossed("_oldest", "check_date"),
                       details=text("Oldest plan was created at ", F.col("_oldest")))
    pv = plan_variety(latest, min_plans)
    f160 = to_findings(pv, 160, 100, "Performance", "Many plans for one query shape",
                       subject=F.lower(F.hex("query_hash")), details_int=F.col("plans"),
                       details=text(F.col("plans"), " plans share one query hash"))
    parts = [f125, f160]
    if configs is not None:
        adhoc_off = latest_capture(configs, ["configuration_id"]).where(
            F.lower(F.trim("name")) == "optimize for ad hoc workloads").where(F.col("value_in_use") == 0) \
            .select("server_name").distinct()
        single = latest.where((F.col("execution_count") == 1) & F.col("database_id").isNull()) \
            .groupBy("server_name", "check_date").agg(F.count_distinct("plan_handle").alias("_n")).where("_n > 1")
        single = single.join(adhoc_off, "server_name", "left_semi")
        parts.append(to_findings(single, 35, 100, "Performance", "Single-use ad hoc plans fill the cache",
                                 details_int=F.col("_n"), details=text(F.col("_n"), " single-use ad hoc plans")))
    return union_findings(parts)


def fleet_query_pareto(qs: DataFrame, pct: int = 95) -> DataFrame:
    """The query shapes that make up `pct`% of the fleet's CPU time over the whole history, with what they read and a sample text.

    A plan counts with what it used since the history of its server began. Ranks need one order over the whole fleet. So that no
    task sorts all shapes, they are grouped by the size of their CPU time, at most some thousand groups. These decide how much
    time lies before each group, and only groups that reach into the share are ranked inside.
    """
    plan = ["server_name", "sql_handle", "plan_handle", "statement_start_offset", "statement_end_offset", "plan_generation_num",
            "creation_time", "query_hash"]
    used = {"cpu_us": "total_worker_time", "executions": "execution_count", "logical_reads": "total_logical_reads"}
    begun = qs.groupBy("server_name").agg(F.min("check_date").alias("_begun"))
    plans = qs.groupBy(*plan).agg(*[F.struct(F.max(c).alias("last"), F.min(c).alias("first")).alias(name) for name, c in used.items()])
    before = F.col("creation_time") <= F.col("_begun")
    shapes = plans.join(begun, "server_name").groupBy("query_hash").agg(
        *[F.sum(F.col(f"{name}.last") - F.when(before, F.col(f"{name}.first")).otherwise(0)).alias(name) for name in used],
        F.count(F.lit(1)).alias("plans"), F.count_distinct("server_name").alias("servers"))
    shapes = shapes.withColumn("_size", F.when(F.col("cpu_us") > 0, F.floor(F.log2("cpu_us") * 64)).otherwise(-1))

    exact = lambda c: F.col(c).cast("decimal(38,0)")
    larger = Window.orderBy(F.desc("_size")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = (shapes.groupBy("_size").agg(F.sum(exact("cpu_us")).alias("_cpu"), F.count(F.lit(1)).alias("_shapes"))
             .select("_size", F.coalesce(F.sum("_cpu").over(larger), F.lit(0)).alias("_cpu_before"),
                     F.coalesce(F.sum("_shapes").over(larger), F.lit(0)).alias("_shapes_before"),
                     F.sum("_cpu").over(Window.partitionBy()).alias("_total")))
    within = lambda c: c * 100 < F.col("_total") * pct
    order = Window.partitionBy("_size").orderBy(F.desc("cpu_us"), "query_hash")
    so_far = F.coalesce(F.sum(exact("cpu_us")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    kept = (shapes.join(sizes.where(within(F.col("_cpu_before"))), "_size")
            .withColumn("cost_rank", (F.row_number().over(order) + F.col("_shapes_before")).cast("int"))
            .withColumn("_before", F.col("_cpu_before") + so_far).where(within(F.col("_before"))))

    statement = statement_text_expr(F.col("batch_text"), F.col("statement_start_offset"), F.col("statement_end_offset"))
    texts = (qs.where(F.col("batch_text").isNotNull()).join(kept.select("query_hash"), "query_hash", "left_semi")
             .groupBy("query_hash").agg(F.min(statement).alias("statement")))
    return kept.join(texts, "query_hash", "left").select(
        "query_hash", "cost_rank", "cpu_us", (F.col("cpu_us").cast("double") * 100 / F.col("_total").cast("double")).alias("pct"),
        "executions", "logical_reads", "plans", "servers", "statement")
