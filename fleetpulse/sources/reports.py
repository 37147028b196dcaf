"""Writing reports as files for people and other tools."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_folder(root: str) -> str:
    """A fresh folder under root for one run, so no earlier output is ever overwritten."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root}/run={stamp}-{uuid.uuid4().hex[:8]}"


def write_report(df: DataFrame, path: str, headers: dict[str, str] | None = None, order_by=None) -> str:
    """One CSV file per server with a header row, standard quoting and empty fields for nulls.

    Rows of one server go to one task (a server's report is bounded by the report's own limit),
    sorted within it, so each `server_name=<name>` folder holds exactly one ordered file.
    """
    cols = [c for c in df.columns if c != "server_name"]
    out = df.select("server_name", *[F.col(c).alias((headers or {}).get(c, c)) for c in cols])
    out = out.repartition("server_name")
    if order_by is not None:
        out = out.sortWithinPartitions("server_name", *order_by)
    (out.write.mode("errorifexists").partitionBy("server_name")
     .option("header", "true").option("quoteAll", "false").option("escape", '"').option("nullValue", "")
     .option("emptyValue", '""').csv(path))
    return path
