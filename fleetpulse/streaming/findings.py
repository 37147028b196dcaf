"""Findings from streamed deltas, added to the findings history once per capture.

`foreachBatch` hands each micro-batch of completed deltas to the batch rules. Every capture's
deltas are emitted together (the delta stream releases a capture whole), so each batch holds
whole captures; the history write replaces a (server, capture, suite, check) group, so replaying a
batch after a restart adds nothing twice, and the wait, counter and file streams never replace each
other's findings of the same capture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import lookups
from ..functions.core import idiv, seconds_crossed
from ..functions.findings import text, to_findings, union_findings, with_suite
from ..operators.counters import growth_findings
from ..operators.files import slow_delta_findings
from ..operators.waits import ignorable_expr
from ..sources.history import findings_history_append, read_findings_history
from .deltas import KINDS


def findings_from_wait_deltas(deltas: DataFrame, n: int = 10) -> DataFrame:
    """Dominant waits (6) and poison waits (30) of each completed capture pair."""
    d = deltas.where(~ignorable_expr("wait_type"))
    dominant = d.where(F.col("delta_wait_ms") > F.col("secs") * 500).withColumn("_r", F.row_number().over(
        Window.partitionBy("server_name", "check_date").orderBy(F.desc("delta_wait_ms"), "wait_type"))) \
        .where(F.col("_r") <= n)
    seconds = idiv("delta_wait_ms", F.lit(1000))
    f6 = to_findings(dominant, 6, 200, "Wait Statistics", F.col("wait_type"), subject=F.col("wait_type"),
                     details_int=seconds, details=text(seconds, " s of waiting in ", F.col("secs"), " s"))
    poison = d.where(F.col("wait_type").isin(lookups.POISON_WAITS) & (F.col("delta_wait_ms") > 1000))
    f30 = to_findings(poison, 30, 10, "Server Performance", F.concat(F.lit("Poison wait: "), F.col("wait_type")),
                      subject=F.col("wait_type"), details_int=seconds,
                      details=text(seconds, " s of a wait that starves the server"))
    return union_findings([f6, f30])


def findings_from_counter_deltas(deltas: DataFrame) -> DataFrame:
    """The counter growth rules (13-16, 29 and 31-33) over each completed capture pair.

    They need the deltas of kind `growth`, in which counters without an instance pair, too.
    """
    return growth_findings(deltas.withColumn("secs", seconds_crossed("previous_check_date", "check_date")))


def stream_findings(spark: SparkSession, delta_outputs: dict[str, str], root: str) -> DataFrame:
    """Read the delta outputs (by kind: wait, growth, file) as streams and append their findings to the history at `root`.

    Slow files (11 and 12) count only beside a matching dominant wait, so the waits are handled first and file deltas look
    their captures up in the history.
    """
    def from_file_deltas(deltas: DataFrame) -> DataFrame:
        return slow_delta_findings(deltas, read_findings_history(spark, root))

    rules = {"wait": findings_from_wait_deltas, "growth": findings_from_counter_deltas, "file": from_file_deltas}
    for kind in sorted(delta_outputs, key=list(rules).index):
        path = delta_outputs[kind]
        source = spark.readStream.schema(KINDS[kind].output_schema).parquet(path)

        def handle(batch: DataFrame, batch_id: int, rule=rules[kind]) -> None:
            found = with_suite(rule(batch), "sampled")
            # Each stream owns its own check ids, so a replayed batch replaces only its own checks
            # and never another stream's findings for the same capture.
            findings_history_append(spark, root, found, ("server_name", "check_date", "suite", "check_id"))

        q = (source.writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{root}/checkpoints/{kind}").trigger(availableNow=True).start())
        q.awaitTermination()
    return read_findings_history(spark, root)
