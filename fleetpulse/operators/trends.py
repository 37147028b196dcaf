"""What is usual for a server: captures out of line, the effect of interventions, and quiet hours for maintenance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .audit import admin_commands, is_buffer_clear, is_plan_clear, is_shrink
from .cpu import busy_at_capture, cpu_hourly_profile
from .files import file_deltas
from .pairs import adjacent_captures
from .servers import config_change_history, server_restarts
from .waits import wait_deltas

CAPTURE = ["server_name", "check_date"]
PAIR = [*CAPTURE, "previous_check_date"]
HOUR_US = 3_600_000_000


def _waiting(waits: DataFrame) -> DataFrame:
    """Waiting time (`wait_ms`) and seconds of each pair of wait captures. Ignorable waits count as none."""
    counted = F.sum(F.when(~F.col("is_ignorable"), F.col("delta_wait_ms")).otherwise(0))
    return wait_deltas(waits).groupBy(*PAIR).agg(counted.alias("wait_ms"), F.max("secs").alias("secs"))


def _median(values: Column) -> Column:
    """Median of an array without nulls; the mean of the middle two if their number is even."""
    ordered, n = F.sort_array(values), F.size(values)
    at = lambda place: F.get(ordered, F.floor(place).cast("int"))
    return (at((n - 1) / 2) + at(n / 2)) / 2


def unusual_captures(waits: DataFrame, files: DataFrame, ring: DataFrame, snapshots: DataFrame, limit: float = 5,
                     hours: int = 24, fewest: int = 12) -> DataFrame:
    """Captures at which a server waits longer, reads or writes slower or uses more CPU than usual, and how many servers do so together.

    Usual is the median of the server's earlier captures of the last `hours` hours, and an amount stands out if it is more than
    `limit` times their median distance above it. With fewer than `fewest` earlier captures nothing is judged. Later
    captures change no verdict, so a history can be judged as it grows.
    """
    stalls = file_deltas(files).groupBy(*CAPTURE).agg(*[F.sum(f"delta_{c}").alias(c) for c in ("reads", "read_stall_ms", "writes", "write_stall_ms")])
    measures = [
        (_waiting(waits), "waits", F.col("wait_ms") / 1000 / F.col("secs")),
        (stalls, "reads", F.try_divide("read_stall_ms", "reads")),
        (stalls, "writes", F.try_divide("write_stall_ms", "writes")),
        (busy_at_capture(ring, snapshots), "cpu", F.col("busy")),
    ]
    amounts = reduce(DataFrame.unionByName, [df.select(*CAPTURE, F.lit(name).alias("measure"), amount.cast("double").alias("amount"))
                                             for df, name, amount in measures]).where(F.col("amount").isNotNull())
    # One number per capture, so a frame holds a day's captures of one server.
    lately = Window.partitionBy("server_name", "measure").orderBy(F.unix_micros("check_date")).rangeBetween(-hours * HOUR_US, -1)
    # The median is bound to a name inside the expression; as a column of its own it would be worked out anew for every distance.
    habit = F.transform(F.array(_median(F.col("_known"))), lambda usual: F.struct(
        usual.alias("usual"), _median(F.transform("_known", lambda amount: F.abs(amount - usual))).alias("spread")))
    judged = (amounts.withColumn("_known", F.collect_list("amount").over(lately)).where(F.size("_known") >= fewest)
              .select(*CAPTURE, "measure", "amount", F.inline(habit))
              .where(F.col("amount") > F.col("usual") + F.col("spread") * limit))
    together = Window.partitionBy("measure", F.floor(F.unix_seconds("check_date") / 900))
    return judged.withColumn("_server", F.dense_rank().over(together.orderBy("server_name"))).select(
        *CAPTURE, "measure", "amount", "usual", "spread", F.max("_server").over(together).cast("long").alias("servers"))


def _interventions(snapshots: DataFrame, configs: DataFrame, trace: DataFrame) -> DataFrame:
    """Restarts, setting changes, cache clears and shrinks, each once, with the time span in which they happened."""
    nobody = F.lit(None).cast("string").alias("subject")
    restarts = server_restarts(snapshots).select("server_name", F.lit("restart").alias("kind"), F.col("restart_time").alias("to_time"), nobody,
                                                 F.col("restart_time").alias("from_time"))
    settings = config_change_history(configs).where(F.col("kind") == "changed").join(adjacent_captures(configs), CAPTURE).select(
        "server_name", F.lit("setting").alias("kind"), F.col("check_date").alias("to_time"), F.col("name").alias("subject"),
        F.col("previous_check_date").alias("from_time"))
    kind = F.when(is_buffer_clear(), "buffer clear").when(is_plan_clear(), "plan clear").when(is_shrink(), "shrink")
    commands = admin_commands(trace).select("server_name", kind.alias("kind"), F.col("start_time").alias("to_time"), F.col("_user").alias("subject"),
                                            F.col("start_time").alias("from_time")).where(F.col("kind").isNotNull())
    return restarts.unionByName(settings).unionByName(commands).distinct()


def intervention_impact(snapshots: DataFrame, configs: DataFrame, trace: DataFrame, waits: DataFrame, files: DataFrame,
                        hours: int = 2) -> DataFrame:
    """Whether restarts, setting changes, cache clears and file shrinks made a server slower or faster.

    Compares waiting time per second and milliseconds per read of the capture pairs in the `hours` hours before with those in the
    `hours` hours after. A setting changed at some time between two captures, so pairs in between count on neither side.
    """
    hour = lambda c: F.floor(F.unix_seconds(c) / 3600)
    span = F.make_interval(hours=F.lit(hours))
    done = _interventions(snapshots, configs, trace)
    sides = F.inline(F.array(
        F.struct(F.lit("before").alias("_side"), (F.col("from_time") - span).alias("_from"), F.col("from_time").alias("_to")),
        F.struct(F.lit("after").alias("_side"), F.col("to_time").alias("_from"), (F.col("to_time") + span).alias("_to"))))
    spans = done.select("*", sides).select("*", F.explode(F.sequence(hour("_from"), hour("_to"))).alias("_hour"))

    reads = file_deltas(files).groupBy(*PAIR).agg(F.sum("delta_read_stall_ms").alias("stall_ms"), F.sum("delta_reads").alias("reads"))
    times = F.inline(F.array(F.struct(F.lit("before").alias("_pair_side"), F.col("check_date").alias("_at")),
                             F.struct(F.lit("after").alias("_pair_side"), F.col("previous_check_date").alias("_at"))))
    pairs = (_waiting(waits).unionByName(reads, allowMissingColumns=True)
             .select(F.col("server_name").alias("_server"), "wait_ms", "secs", "stall_ms", "reads", times).withColumn("_at_hour", hour("_at")))
    # Pairs meet interventions by hour, so those of a large server spread over its hours.
    met = spans.join(pairs, (F.col("server_name") == F.col("_server")) & (F.col("_side") == F.col("_pair_side")) & (F.col("_hour") == F.col("_at_hour"))
                     & F.col("_at").between(F.col("_from"), F.col("_to")), "left")

    def total(column: str, side: str) -> Column:
        return F.sum(F.when(F.col("_side") == side, F.col(column)))

    figures = [f(side).alias(f"{name}_{side}") for name, f in {
        "wait": lambda side: F.try_divide(total("wait_ms", side) / 1000, total("secs", side)),
        "read_ms": lambda side: F.try_divide(total("stall_ms", side), total("reads", side))}.items() for side in ("before", "after")]
    return met.groupBy(*done.columns).agg(*figures).select(
        "server_name", "kind", "to_time", "subject", "from_time", "wait_before", "wait_after",
        F.try_divide("wait_after", "wait_before").alias("wait_ratio"), "read_ms_before", "read_ms_after")


def _backup_seconds(backups: DataFrame) -> DataFrame:
    """Seconds in which at least one backup of a server ran, by hour of the day (UTC).

    Backups are cut at full hours first, so each hour of a server is merged on its own.
    """
    runs = backups.select("server_name", F.unix_micros("backup_start_date").alias("_from"), F.unix_micros("backup_finish_date").alias("_to")) \
        .where(F.col("_to") >= F.col("_from")).distinct()
    hour = lambda c: F.floor(F.col(c) / HOUR_US)
    pieces = runs.select("*", F.explode(F.sequence(hour("_from"), hour("_to"))).alias("_hour")).select(
        "server_name", "_hour", F.greatest("_from", F.col("_hour") * HOUR_US).alias("_from"), F.least("_to", (F.col("_hour") + 1) * HOUR_US).alias("_to"))
    earlier = Window.partitionBy("server_name", "_hour").orderBy("_from", "_to").rowsBetween(Window.unboundedPreceding, -1)
    added = F.greatest(F.col("_to") - F.greatest("_from", F.max("_to").over(earlier)), F.lit(0))
    return pieces.withColumn("_added", added).groupBy("server_name", F.pmod("_hour", F.lit(24)).cast("int").alias("hour_of_day")) \
        .agg((F.sum("_added") / 1e6).alias("backup_seconds"))


def maintenance_windows(ring: DataFrame, snapshots: DataFrame, backups: DataFrame, hours: int = 4) -> DataFrame:
    """Each server's hours of the day (UTC), ranked by how quiet the `hours` hours (1 to 24) from then on are, with the backup work that runs there now."""
    profile = cpu_hourly_profile(ring, snapshots).withColumn("_hour", F.pmod(F.floor(F.unix_seconds("hour") / 3600), F.lit(24)))
    loads = profile.groupBy("server_name").agg(F.array(*[F.avg(F.when(F.col("_hour") == h, F.col("avg_process_pct"))) for h in range(24)]).alias("_loads"))
    day = loads.select("server_name", "_loads", F.posexplode("_loads").alias("hour_of_day", "load_pct"))
    ahead = F.slice(F.concat("_loads", "_loads"), F.col("hour_of_day") + 1, F.lit(hours))
    day = day.withColumn("window_load_pct", F.aggregate(ahead, F.lit(0.0), lambda total, load: total + load) / hours)
    quietest = Window.partitionBy("server_name").orderBy(F.asc_nulls_last("window_load_pct"), "hour_of_day")
    return day.withColumn("window_rank", F.row_number().over(quietest)).join(_backup_seconds(backups), ["server_name", "hour_of_day"], "left").select(
        "server_name", "hour_of_day", "load_pct", "window_load_pct", "window_rank", F.coalesce("backup_seconds", F.lit(0.0)).alias("backup_seconds"))
