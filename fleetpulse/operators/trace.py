"""What the event trace holds: recurring error messages, and how complete the trace itself is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.core import hours_crossed
from .pairs import earliest_extract, latest_capture


def message_signature(message: Column | str) -> Column:
    """An error message with quoted names and numbers masked, so that messages of one kind become equal."""
    masked = F.regexp_replace(message, "'[^']*'", "?")
    masked = F.regexp_replace(masked, "[0-9]+", "#")
    return F.trim(F.regexp_replace(masked, "[ \\t\\r\\n]+", " "))


def error_signatures(trace: DataFrame, new_hours: int = 24) -> DataFrame:
    """The fleet's error-log messages by error number and signature: how often, on how many servers, how severe, since when,
    and whether the first came within the last `new_hours` hours. Texts are masked before anything is shuffled."""
    errors = trace.where((F.col("event_class") == 22) & F.col("text_data").isNotNull()).select(
        "server_name", "event_sequence", "check_date", "error", "severity", "start_time", message_signature("text_data").alias("signature"))
    latest = trace.agg(F.max("check_date")).scalar()
    return earliest_extract(errors, ["server_name", "event_sequence"]).groupBy("error", "signature").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("server_name").alias("servers"), F.max("severity").alias("max_severity"),
        F.min("start_time").alias("first_at"), F.max("start_time").alias("last_at"),
    ).withColumn("is_new", F.col("first_at") > latest - F.make_interval(hours=F.lit(new_hours)))


def trace_coverage(trace: DataFrame, configs: DataFrame) -> DataFrame:
    """Per server, how many hours of event trace are held, how many events are missing from it, and whether it is switched on."""
    events = trace.groupBy("server_name", "event_sequence").agg(F.min("start_time").alias("start_time"), F.max("check_date").alias("check_date"))
    held = events.groupBy("server_name").agg(
        F.count(F.lit(1)).alias("events"), F.min("start_time").alias("held_from"), F.max("check_date").alias("held_to"),
        (F.max("event_sequence") - F.min("event_sequence") + 1).alias("_span"))
    setting = latest_capture(configs).where(F.lower(F.trim("name")) == "default trace enabled") \
        .groupBy("server_name").agg((F.max("value_in_use") == 1).alias("trace_enabled"))
    return held.join(setting, "server_name", "left").select(
        "server_name", "events", "held_from", "held_to", hours_crossed("held_from", "held_to").alias("hours_held"),
        (F.col("_span") - F.col("events")).alias("missing_events"), "trace_enabled")
