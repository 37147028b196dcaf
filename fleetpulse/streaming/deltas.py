"""Capture-pair deltas over telemetry arriving as a stream.

The landed table is read as a file stream with its declared schema. Rows that landed more than
`delay` after their capture are late and dropped; the rest pass an event-time watermark of the
same delay, so once the watermark passes a capture, every on-time row of it has arrived. State is
kept by `applyInPandasWithState` per server and bucket of its series, so a large server spreads over
many tasks: captures wait in state until complete, then pair with the server's previous complete
capture (the baseline) and are emitted once. Every bucket is told of every capture of its server, so
a series that a capture lacks is never paired across it. A baseline expires when the watermark is
more than the pairing limit past it.

Rows travel packed: a task of the scan turns its rows of a server and bucket into one Arrow buffer, and the pairing hands its
deltas on in the same way. So the shuffle, the state and the conversions for Python handle a few buffers, not every row.

Event time only moves with arriving rows. Collectors therefore also land heartbeat rows (a null
server and a capture time) that say "landing is complete up to here"; they advance the watermark
for servers that fall silent and let a finite replay flush its last captures. The output and
state are checkpointed, so a restarted query resumes without loss or repeated output.
"""

from __future__ import annotations

import datetime as dt
import functools
import pickle
import zlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ..sources.history import is_folder, path_exists
from ..sources.schemas import SCHEMAS

US_PER_S = 1_000_000
ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "double": pa.float64(),
               "timestamp": pa.timestamp("us", tz="UTC")}


@dataclass(frozen=True)
class DeltaKind:
    table: str
    series: list[str]
    values: list[str]
    output_schema: str
    row_filter: str | None = None
    trimmed: bool = False
    null_keys_pair: bool = False
    emit: object = None
    columns: list[str] = field(default_factory=list)
    carried: list[str] = field(default_factory=list)


def _quotient(a: pa.Array, b: pa.Array) -> pa.Array:
    """Integer division toward zero; 0 where the divisor is 0."""
    none = pc.equal(b, 0)
    return pc.if_else(none, 0, pc.divide(a, pc.if_else(none, 1, b)))


def _series_codes(rows: pa.Table, series: list[str]) -> np.ndarray:
    """A number for each row, equal for rows of the same series; nulls are equal, too."""
    codes = np.zeros(len(rows), dtype="int64")
    for name in series:
        part = rows[name].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        codes = np.unique(codes * (part.max(initial=0) + 1) + part, return_inverse=True)[1]
    return codes


def _pair_adjacent(rows: pa.Table, captures: np.ndarray, since: int | None, series: list[str], values: list[str],
                   max_minutes: int) -> pa.Table:
    """The rows captured after `since`, each next to the same series in the capture before, for all captures at once.

    `captures` holds the sorted times of all captures, also of those without any of the rows. Of rows that repeat a series in a
    capture, the first counts. Adds `<value>_prev`, previous_check_date and secs. The cost of a group then follows its rows,
    however many captures they come from.
    """
    at, code = np.searchsorted(captures, _us(rows)), _series_codes(rows, series)
    order = np.lexsort((at, code))
    repeated = (np.diff(code[order], prepend=-1) == 0) & (np.diff(at[order], prepend=-1) == 0)
    order = order[~repeated]
    prev, cur = order[:-1], order[1:]
    start, end = captures[at[prev]] // US_PER_S, captures[at[cur]] // US_PER_S
    minutes = end // 60 - start // 60
    pairs = (code[prev] == code[cur]) & (at[prev] + 1 == at[cur]) & (minutes >= 1) & (minutes <= max_minutes)
    if since is not None:
        pairs &= captures[at[cur]] > since
    prev, cur = prev[pairs], cur[pairs]
    paired, before = rows.take(pa.array(cur)), rows.select(values).take(pa.array(prev))
    return _with(paired, previous_check_date=pa.array(captures[at[prev]]).cast(rows.schema.field("check_date").type),
                 secs=pa.array((end - start)[pairs]), **{f"{v}_prev": before[v] for v in values})


def _us(rows: pa.Table) -> np.ndarray:
    return rows["check_date"].cast(pa.int64()).to_numpy()


def _with(rows: pa.Table, **columns: pa.Array) -> pa.Table:
    for name, column in columns.items():
        rows = rows.append_column(name, column)
    return rows


def _growth(p: pa.Table, value: str) -> pa.Array:
    return pc.subtract(p[value], p[f"{value}_prev"])


def _emit_waits(p: pa.Table) -> pa.Table:
    p = _with(p, delta_wait_ms=_growth(p, "wait_time_ms"), delta_signal_ms=_growth(p, "signal_wait_time_ms"),
              delta_tasks=_growth(p, "waiting_tasks_count"))
    return p.filter(pc.greater_equal(p["delta_wait_ms"], 0))


def _emit_files(p: pa.Table) -> pa.Table:
    reads, writes = _growth(p, "num_of_reads"), _growth(p, "num_of_writes")
    read_stall, write_stall = _growth(p, "io_stall_read_ms"), _growth(p, "io_stall_write_ms")
    p = _with(p, delta_reads=reads, delta_writes=writes, delta_read_stall_ms=read_stall, delta_write_stall_ms=write_stall,
              avg_read_stall_ms=_quotient(read_stall, reads), avg_write_stall_ms=_quotient(write_stall, writes))
    return p.filter(pc.and_(pc.greater_equal(reads, 0), pc.greater_equal(writes, 0)))


def _emit_counters(p: pa.Table) -> pa.Table:
    delta = _growth(p, "cntr_value")
    return _with(p, delta=delta, per_second=pc.divide(pc.cast(delta, pa.float64(), safe=False), pc.cast(p["secs"], pa.float64())))


KINDS = {
    "wait": DeltaKind(
        "wait_samples", ["wait_type"], ["wait_time_ms", "signal_wait_time_ms", "waiting_tasks_count"],
        "server_name string, check_date timestamp, previous_check_date timestamp, wait_type string, secs bigint, "
        "delta_wait_ms bigint, delta_signal_ms bigint, delta_tasks bigint",
        row_filter="wait_time_ms > 0 AND waiting_tasks_count > 0", emit=_emit_waits,
        columns=["secs", "delta_wait_ms", "delta_signal_ms", "delta_tasks"]),
    "file": DeltaKind(
        "file_samples", ["database_id", "file_id"],
        ["num_of_reads", "io_stall_read_ms", "num_of_writes", "io_stall_write_ms"],
        "server_name string, check_date timestamp, previous_check_date timestamp, database_id bigint, file_id bigint, "
        "secs bigint, delta_reads bigint, delta_read_stall_ms bigint, avg_read_stall_ms bigint, delta_writes bigint, "
        "delta_write_stall_ms bigint, avg_write_stall_ms bigint, type int, database_name string, physical_name string",
        emit=_emit_files, carried=["type", "database_name", "physical_name"],
        columns=["secs", "delta_reads", "delta_read_stall_ms", "avg_read_stall_ms", "delta_writes",
                 "delta_write_stall_ms", "avg_write_stall_ms"]),
    "counter": DeltaKind(
        "counter_samples", ["object_name", "counter_name", "instance_name"], ["cntr_value"],
        "server_name string, check_date timestamp, previous_check_date timestamp, object_name string, "
        "counter_name string, instance_name string, delta bigint, per_second double",
        trimmed=True, emit=_emit_counters, columns=["delta", "per_second"]),
}
# The growth rules add up a server's counters, and server-wide ones often land without an instance.
KINDS["growth"] = replace(KINDS["counter"], null_keys_pair=True)


#: Rows that a task packs at once, and the most that one buffer of deltas holds.
PACKED_ROWS = 250_000


def _packed(rows: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(rows)
    return out.getvalue().to_pybytes()


def _unpacked(buffer) -> pa.Table:
    return pa.ipc.open_stream(buffer).read_all()


def _pack_rows(buckets: int):
    """Packs the rows of each server and bucket, next to the latest of their times.

    Every bucket of a server also gets a row without a series for each of the server's captures.
    """
    def pack(rows: pa.Table) -> pa.RecordBatch:
        at = rows.schema.get_field_index("check_date")
        rows = rows.set_column(at, "check_date", rows["check_date"].cast(pa.int64()).cast(pa.timestamp("us")))
        seen = rows.select(["server_name", "check_date"]).group_by(["server_name", "check_date"], use_threads=False).aggregate([])
        marks = [seen.append_column("bucket", pa.repeat(pa.scalar(b, pa.int32()), len(seen))) for b in range(buckets)]
        rows = pa.concat_tables([rows, *marks], promote_options="default").combine_chunks()
        group = _series_codes(rows, ["server_name", "bucket"])
        order = np.argsort(group, kind="stable")
        rows, starts = rows.take(pa.array(order)), np.flatnonzero(np.diff(group[order], prepend=-1))
        packed = [_packed(rows.slice(start, end - start).drop_columns(["server_name", "bucket"]))
                  for start, end in zip(starts, [*starts[1:], len(rows)])]
        firsts = rows.select(["server_name", "bucket"]).take(pa.array(starts)).combine_chunks()
        latest = pa.array(np.maximum.reduceat(_us(rows), starts)).cast(pa.timestamp("us", tz="UTC"))
        return pa.RecordBatch.from_pydict({"server_name": firsts["server_name"].combine_chunks(), "check_date": latest,
                                           "bucket": firsts["bucket"].combine_chunks(), "rows": pa.array(packed, pa.binary())})

    def run(batches):
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += len(batch)
            if count >= PACKED_ROWS:
                yield pack(pa.Table.from_batches(held))
                held, count = [], 0
        if count:
            yield pack(pa.Table.from_batches(held))

    return run


def _on_packed(step):
    """The step of a group over packed rows, with packed deltas."""
    def run(key, batches, state):
        for deltas in step(key, (_unpacked(rows) for batch in batches for rows in batch["rows"]), state):
            deltas = pa.Table.from_pandas(deltas, preserve_index=False)
            yield pd.DataFrame({"rows": [_packed(deltas.slice(start, PACKED_ROWS)) for start in range(0, len(deltas), PACKED_ROWS)]})

    return run


def _unpack_deltas(types: dict[str, pa.DataType]):
    def run(batches):
        schema = pa.schema(types)
        for batch in batches:
            for rows in batch["rows"]:
                yield from _unpacked(rows.as_buffer()).select(schema.names).replace_schema_metadata().cast(schema).to_batches()

    return run


def _table(rows: pd.DataFrame | pa.Table, schema: pa.Schema) -> pa.Table:
    if isinstance(rows, pa.Table):
        return rows.select(schema.names).cast(schema)
    return pa.Table.from_pydict({f.name: pa.Array.from_pandas(rows[f.name], type=f.type) for f in schema}, schema=schema)


def _make_step(kind: DeltaKind, max_minutes: int):
    # The closure is shipped to Python workers: capture plain values and functions only.
    series, values, emit = list(kind.series), list(kind.values), kind.emit
    unkeyed = pc.and_ if kind.null_keys_pair else pc.or_
    types = {f.name: f.dataType for f in SCHEMAS[kind.table]}
    kept = pa.schema([("check_date", pa.timestamp("us")), *[
        (c, pa.string() if isinstance(types[c], T.StringType) else pa.int64()) for c in [*series, *values, *kind.carried]]])
    out_cols = ["server_name", "check_date", "previous_check_date", *series, *kind.columns, *kind.carried]
    limit_us = max_minutes * 60 * US_PER_S

    def step(key, batches, state):
        # A fleet has thousands of groups of a few thousand rows each. Arrow's fixed cost per call is far below that of pandas.
        server = key[0]
        if server is None:
            for _ in batches:
                pass
            return
        if state.exists:
            pending, baseline, base_time = pickle.loads(zlib.decompress(state.get[0]))
        else:
            pending, baseline, base_time = kept.empty_table(), kept.empty_table(), None
        watermark_us = max(state.getCurrentWatermarkMs(), 0) * 1000
        landed = [_table(b, kept) for b in batches if len(b)]
        # Rows of captures that were complete before they came are late.
        pending = pa.concat_tables([pending, *[rows.filter(pa.array(_us(rows) >= watermark_us)) for rows in landed]])
        out = None
        times = _us(pending)
        complete = times < watermark_us
        if complete.any():
            captures = np.unique(times[complete] if base_time is None else np.append(times[complete], base_time))
            # Marks have no series key at all and never pair; nor do rows that lack a part of it, unless nulls pair.
            rows = pending.filter(pa.array(complete))
            rows = rows.filter(pc.invert(functools.reduce(unkeyed, [pc.is_null(rows[c]) for c in series])))
            rows = pa.concat_tables([baseline, rows]).combine_chunks()
            out = emit(_pair_adjacent(rows, captures, base_time, series, values, max_minutes))
            base_time = int(captures[-1])
            baseline = rows.filter(pa.array(_us(rows) == base_time))
            pending, times = pending.filter(pa.array(~complete)), times[~complete]
        expired = base_time is not None and base_time + limit_us < watermark_us
        if not len(pending) and (base_time is None or expired):
            state.remove()
        else:
            # A first run holds its whole backlog here; series names repeat so much that it shrinks to a fraction.
            state.update((zlib.compress(pickle.dumps((pending, baseline, base_time)), 1),))
            next_us = int(times.min()) if len(pending) else base_time + limit_us
            state.setTimeoutTimestamp(max(next_us // 1000, state.getCurrentWatermarkMs() + 1))
        if out is not None and len(out):
            out = out.append_column("server_name", pa.repeat(server, len(out))).select(out_cols)
            yield out.to_pandas(types_mapper=pd.ArrowDtype)

    return step


def delta_stream(spark: SparkSession, base_dir: str, kind: str, heartbeat_dir: str, delay_hours: int = 2,
                 max_minutes: int = 60, buckets: int = 8, files_per_batch: int | None = None) -> DataFrame:
    """The streaming DataFrame of one kind of delta (not yet started).

    `files_per_batch` bounds what one micro-batch reads. It suits tables whose files land in order of their captures, as
    collectors write them; a file that holds captures from before the watermark would count as late. Without it, a
    micro-batch takes all that has landed since the last one.
    """
    k = KINDS[kind]
    schema = SCHEMAS[k.table]
    landed = spark.readStream.schema(schema)
    if files_per_batch is not None:
        landed = landed.option("maxFilesPerTrigger", files_per_batch)
    if is_folder(spark, f"{base_dir}/{k.table}.parquet"):
        rows = landed.parquet(f"{base_dir}/{k.table}.parquet")
    else:  # a stream can't be given a single file: take it from its folder by name
        rows = landed.option("pathGlobFilter", f"{k.table}.parquet").parquet(base_dir)
    rows = rows.where(F.col("landed_at") <= F.col("check_date") + F.make_interval(hours=F.lit(delay_hours)))
    # Each heartbeat is its own folder; the glob is listed again at every trigger.
    beats = spark.readStream.schema(schema).parquet(f"{heartbeat_dir}/*")
    data = rows.unionByName(beats)
    # A filter that dropped the heartbeats (null server) would stop them from moving event time.
    # They are kept, and their group (the null server) emits nothing.
    if k.row_filter is not None:
        data = data.where(F.col("server_name").isNull() | F.expr(k.row_filter))
    series = [F.rtrim(c).alias(c) if k.trimmed else F.col(c) for c in k.series]
    data = data.select("server_name", "check_date", *series, *k.values, *k.carried) \
        .withColumn("bucket", F.pmod(F.hash(*k.series), F.lit(buckets)))
    packed = data.mapInArrow(_pack_rows(buckets), "server_name string, check_date timestamp, bucket int, rows binary")
    deltas = packed.withWatermark("check_date", f"{delay_hours} hours").groupBy("server_name", "bucket").applyInPandasWithState(
        _on_packed(_make_step(k, max_minutes)), "rows binary", "state binary", "append", GroupStateTimeout.EventTimeTimeout)
    types = dict(column.split() for column in k.output_schema.split(", "))
    return deltas.mapInArrow(_unpack_deltas({name: ARROW_TYPES[of] for name, of in types.items()}), k.output_schema)


def write_heartbeat(spark: SparkSession, heartbeat_dir: str, table: str, at: dt.datetime) -> None:
    """Land one heartbeat row: landing of `table` is complete up to `at`."""
    name = f"{heartbeat_dir}/hb-{int(at.replace(tzinfo=dt.timezone.utc).timestamp())}"
    if path_exists(spark, name):
        return
    spark.createDataFrame([(None, at)], "server_name string, check_date timestamp") \
        .select(*[(F.col(f.name) if f.name in ("server_name", "check_date") else F.lit(None)).cast(f.dataType)
                  .alias(f.name) for f in SCHEMAS[table].fields]) \
        .coalesce(1).write.mode("errorifexists").parquet(name)


def write_mark(spark: SparkSession, folder: str, until: dt.datetime) -> None:
    """Remember how far a stream, or what reads it, has come."""
    spark.createDataFrame([(until,)], "until timestamp").coalesce(1).write.mode("append").parquet(folder)


def read_mark(spark: SparkSession, folder: str) -> dt.datetime | None:
    """The latest time written by `write_mark`, if any."""
    if not path_exists(spark, folder):
        return None
    return spark.read.schema("until timestamp").parquet(folder).agg(F.max("until")).first()[0]


def run_delta_stream(spark: SparkSession, base_dir: str, kind: str, root: str, delay_hours: int = 2,
                     max_minutes: int = 60, files_per_batch: int | None = None, complete: bool = True) -> DataFrame:
    """Process everything landed under base_dir and return the deltas written so far. Re-running resumes from the
    checkpoint and writes nothing twice. The mark in `root`/complete says up to where captures are paired and written.

    `complete` says that no more rows of the landed captures will come, so the last ones are paired at once. While a table
    is still being landed, pass False: captures of the last `delay_hours` then wait for the next run.
    """
    k = KINDS[kind]
    out, checkpoint, beats = f"{root}/out", f"{root}/checkpoint", f"{root}/heartbeats"

    def land_heartbeat():
        last = spark.read.schema(SCHEMAS[k.table]).parquet(f"{base_dir}/{k.table}.parquet").agg(
            F.max("check_date")).first()[0]
        if last is not None:
            write_heartbeat(spark, beats, k.table, last + dt.timedelta(hours=delay_hours, seconds=2))

    # One micro-batch takes all that has landed, so the heartbeat can come with it and every capture is paired in the next.
    # Of several micro-batches, the heartbeat would make the later ones late.
    at_once = complete and files_per_batch is None
    if at_once:
        land_heartbeat()
    if not path_exists(spark, beats):
        spark.createDataFrame([], SCHEMAS[k.table]).write.mode("errorifexists").parquet(f"{beats}/empty")
    stream = delta_stream(spark, base_dir, kind, beats, delay_hours, max_minutes, files_per_batch=files_per_batch)

    def run():
        q = (stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
        q.awaitTermination()
        watermarks = [p["eventTime"]["watermark"] for p in q.recentProgress if "watermark" in p["eventTime"]]
        if watermarks:
            write_mark(spark, f"{root}/complete", dt.datetime.fromisoformat(max(watermarks)))

    run()
    if complete and not at_once:
        land_heartbeat()
        run()
    return spark.read.schema(k.output_schema).parquet(out)


def run_delta_streams(spark: SparkSession, base_dir: str, roots: dict[str, str], delay_hours: int = 2,
                      files_per_batch: int | None = None, complete: bool = True) -> dict[str, DataFrame]:
    """Run the delta streams of several kinds side by side, each with its own root, and return their deltas by kind."""
    with ThreadPoolExecutor(len(roots)) as pool:
        runs = {kind: pool.submit(run_delta_stream, spark, base_dir, kind, root, delay_hours, files_per_batch=files_per_batch,
                                  complete=complete) for kind, root in roots.items()}
        return {kind: run.result() for kind, run in runs.items()}
