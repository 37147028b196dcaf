"""How complete the landed telemetry is, table by table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.core import idiv

SERVER_DAY = ["server_name", "day"]


def _table_days(name: str, rows: DataFrame) -> DataFrame:
    """One row per server and day of a table. Rows are compared by two hashes of all their columns, so that no text or plan is
    shuffled; a hash passes over nulls, so it also takes which columns are null."""
    compared = [F.col(c) for c in rows.columns if c != "landed_at"]
    row = [*compared, *[c.isNull() for c in compared]]
    late = F.col("landed_at") > F.col("check_date") + F.make_interval(hours=F.lit(2)) if "landed_at" in rows.columns else F.lit(None).cast("boolean")
    marked = rows.select("server_name", "check_date", F.to_date("check_date").alias("day"), late.alias("late"),
                         F.struct(F.xxhash64(*row), F.hash(*reversed(row))).alias("row"))
    # Repeats are counted per distinct row first, so a server with very many rows spreads over all of them.
    distinct = marked.groupBy(*SERVER_DAY, "check_date", "row").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("late").cast("long")).alias("late"))
    captures = distinct.groupBy(*SERVER_DAY, "check_date").agg(
        F.sum("n").alias("landed"), F.sum(F.col("n") - 1).alias("copies"), F.sum("late").alias("late"))
    before = F.lag("check_date").over(Window.partitionBy("server_name").orderBy("check_date"))
    gap = F.unix_micros("check_date") - F.unix_micros(before)
    return captures.withColumn("gap", gap).groupBy(*SERVER_DAY).agg(
        F.sum("landed").alias("landed"), F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("captures"), F.sum("late").alias("late"),
        idiv(F.max("gap"), F.lit(60_000_000)).alias("longest_gap_minutes")).withColumn("table_name", F.lit(name))


def telemetry_quality(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, copies, captures, late rows and the longest gap of every table for every server and day on which any table has rows.

    A table is `silent` on a day on which the server itself was seen, but the table has nothing of it: rules that read it then find
    nothing, which looks like good health.
    """
    landed = reduce(DataFrame.unionByName, [_table_days(name, rows) for name, rows in tables.items()])
    names = F.array(*map(F.lit, tables))
    grid = landed.groupBy(*SERVER_DAY).agg(F.max((F.col("table_name") == "server_snapshots").cast("int")).alias("seen"))
    days = grid.select(*SERVER_DAY, "seen", F.explode(names).alias("table_name")).join(landed, [*SERVER_DAY, "table_name"], "left")
    timed = F.col("table_name").isin([name for name, rows in tables.items() if "landed_at" in rows.columns])
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("landed", "copies", "captures")]
    return days.select(
        "table_name", *SERVER_DAY, *counts, F.when(timed, F.coalesce("late", F.lit(0))).alias("late"), "longest_gap_minutes",
        (F.col("landed").isNull() & (F.col("seen") == 1)).alias("silent"))
