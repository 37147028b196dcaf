"""Pairing each capture with the same server's previous capture.

Cumulative counters (waits, file I/O, performance counters, query statistics) only mean something
as a difference between two captures. A capture pairs with the immediately previous capture of the
same server, even when a particular series is missing from that previous capture; in that case the
series has no pair. Servers never pair with each other.

Plan shape: one hash shuffle by (server_name, series keys) serves both the de-duplication and the
`lag` window, so a server holding a large share of rows is still spread over its series. The list
of captures (one row per server and capture) is joined back to require adjacency; adaptive
execution broadcasts it when its measured size is small and falls back to a sort-merge join
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.core import minutes_crossed, seconds_crossed


def adjacent_captures(df: DataFrame) -> DataFrame:
    """(server_name, check_date, previous_check_date) over the distinct captures of a table."""
    caps = df.select("server_name", "check_date").distinct()
    w = Window.partitionBy("server_name").orderBy("check_date")
    return caps.withColumn("previous_check_date", F.lag("check_date").over(w))


#: Rows that a task of a large shuffle sorts at once.
ROWS_PER_TASK = 500_000


def tasks_for(landed: DataFrame) -> int | None:
    """Into how many tasks to deal the rows of a landed table, or None where Spark's own choice does.

    Adaptive execution sizes tasks by compressed bytes. The names in telemetry repeat so much that such a task can hold gigabytes
    once it sorts its rows, so a large table is dealt by its number of rows, which Parquet files state in their footers.
    """
    tasks = -(-landed.count() // ROWS_PER_TASK)
    return max(tasks, int(landed.sparkSession.conf.get("spark.sql.shuffle.partitions"))) if tasks > 1 else None


def deal(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """`df` shuffled by the keys, into `tasks` tasks if given."""
    return df.repartition(*keys) if tasks is None else df.repartition(tasks, *keys)


def pair_captures(df: DataFrame, keys: list[str], values: list[str], *, captures: DataFrame | None = None,
                  carry: list[str] | None = None, tasks: int | None = None) -> DataFrame:
    """Rows of each series next to the same series in the server's previous capture.

    `df` must hold one row per (server_name, check_date, *keys); null keys pair with null keys.
    Output: server_name, check_date, previous_check_date, keys, carried columns, each value and
    `prev_<value>`, plus `secs` and `minutes` (boundaries crossed between the two captures).
    `captures` defaults to the distinct captures of `df` itself. `tasks` is the `tasks_for` of a large table.
    """
    carry = carry or []
    caps = adjacent_captures(df if captures is None else captures)
    if tasks is not None:  # where the captures are too many to broadcast, the rows are dealt like them
        caps = deal(caps, tasks, "server_name", "check_date", "previous_check_date")
    w = Window.partitionBy("server_name", *keys).orderBy("check_date")
    lagged = df.select(
        "server_name", "check_date", *keys, *carry, *values,
        F.lag("check_date").over(w).alias("_series_prev"),
        *[F.lag(v).over(w).alias(f"prev_{v}") for v in values],
    )
    paired = (lagged.join(caps, ["server_name", "check_date"])
              .where(F.col("_series_prev") == F.col("previous_check_date"))
              .drop("_series_prev"))
    return (paired
            .withColumn("secs", seconds_crossed("previous_check_date", "check_date"))
            .withColumn("minutes", minutes_crossed("previous_check_date", "check_date")))


def dedup_for_pairing(df: DataFrame, keys: list[str], tasks: int | None = None) -> DataFrame:
    """One row per (server_name, check_date, *keys), shuffled once by (server_name, *keys).

    Repeats are found by sorting each series in time, in the order that the later pairing window needs, too. So Spark adds no
    second exchange or sort, and a task holds its rows once; hash aggregates would hold each of them two more times.
    """
    w = Window.partitionBy("server_name", *keys).orderBy("check_date")
    return (deal(df, tasks, "server_name", *keys).withColumn("_before", F.lag(F.struct("check_date")).over(w))
            .where(F.col("_before").isNull() | ~F.col("_before.check_date").eqNullSafe(F.col("check_date"))).drop("_before"))


def latest_capture(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows of each server's latest capture in `df`.

    The latest check_date per server is a one-row-per-server aggregate (partially aggregated
    before its shuffle); joining it back lets adaptive execution broadcast it, so a server that
    holds a large share of rows is never gathered into one task.
    """
    latest = df.groupBy("server_name").agg(F.max("check_date").alias("check_date"))
    rows = df.join(latest, ["server_name", "check_date"], "left_semi")
    return rows.dropDuplicates(["server_name", "check_date", *keys]) if keys else rows


def last_before(moments: DataFrame, at: str, rows: DataFrame, time: str, columns: list[str], *,
                inclusive: bool = False, ties: list[str] | None = None) -> DataFrame:
    """For each (server_name, `at`) of `moments`, the server's last row of `rows` before that moment.

    Rows at the moment itself count only if `inclusive`. Of rows at the same time, the greatest by `ties` is taken. Output:
    server_name, `at` and the columns, null where no row comes before. Both sides are sorted into one sequence per
    server and read once, so `rows` should hold a capture or an event each, not all series of a capture.
    """
    keys = [f"_tie{i}" for i in range(len(ties or []))]
    value = F.struct(*columns).alias("_row")
    known = rows.select("server_name", F.col(time).alias(at), F.lit(0 if inclusive else 1).alias("_order"),
                        *[F.col(t).alias(k) for t, k in zip(ties or [], keys)], value)
    asked = moments.select("server_name", at).distinct().withColumn("_order", F.lit(1 if inclusive else 0)) \
        .withColumn("_asked", F.lit(True))
    both = known.unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy("server_name").orderBy(at, "_order", *keys).rowsBetween(Window.unboundedPreceding, 0)
    return (both.withColumn("_row", F.last("_row", ignorenulls=True).over(so_far)).where("_asked")
            .select("server_name", at, *[F.col(f"_row.{c}") for c in columns]))


def earliest_extract(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key from its earliest extract (smallest check_date).

    Extracts overlap, so one event or backup can land several times; rows of the same extract are
    copies, so taking the earliest extract makes the choice deterministic.
    """
    w = Window.partitionBy(*keys).orderBy("check_date")
    return df.withColumn("_x", F.row_number().over(w)).where(F.col("_x") == 1).drop("_x")
