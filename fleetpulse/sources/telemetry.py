"""Reading landed telemetry.

`read_telemetry` scans one table with its declared schema; `Telemetry` gives lazy, cached access to
all tables under one folder (`<base>/<table>.parquet`). Nothing is read until an action runs, and
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import SCHEMAS


def read_telemetry(spark: SparkSession, table: str, source: str, format: str = "parquet",
                   options: dict | None = None) -> DataFrame:
    """Typed scan of one telemetry table.

    `source` is a path (Parquet, CSV or JSON) or, for `format="jdbc"`, a JDBC URL; JDBC reads take
    `dbtable`, `partitionColumn`, bounds and `numPartitions` through `options` so a large table is
    read in parallel ranges.
    """
    schema = SCHEMAS[table]
    reader = spark.read.options(**(options or {}))
    if format == "jdbc":
        df = reader.format("jdbc").option("url", source).load()
        return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    if format == "csv":
        return reader.schema(schema).option("header", "true").csv(source)
    return reader.schema(schema).format(format).load(source)


class Telemetry:
    """All telemetry tables of one landing folder, read on first use."""

    def __init__(self, spark: SparkSession, base_dir: str, format: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.format = format
        self._cache: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        return f"{self.base_dir}/{table}.{self.format}"

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in SCHEMAS:
            raise AttributeError(table)
        if table not in self._cache:
            self._cache[table] = read_telemetry(self.spark, table, self.path(table), self.format)
        return self._cache[table]

    def __getitem__(self, table: str) -> DataFrame:
        return getattr(self, table)
