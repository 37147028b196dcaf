"""Helpers the corpus operators share: reading, intermediate tables, null-safe joins and distributed numbering."""

from __future__ import annotations

import tempfile
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def working_dir(spark: SparkSession) -> str:
    """The shared folder of `spark.checkpoint.dir`; a session on one machine without it gets a folder of its own."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes df to the shared folder and reads it back.

    This cuts the lineage at files that outlive any executor, and lets Spark choose join strategies by the real size.
    """
    spark = df.sparkSession
    path = f"{working_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on columns of the same name in which null equals null; the left side's keys stay."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = reduce(Column.__and__, [left[k].eqNullSafe(renamed[f"_right_{k}"]) for k in keys])
    return left.join(renamed, same, how).drop(*[f"_right_{k}" for k in keys])


def numbered(rows: DataFrame, key: str, spread: list[str], order: list[str], name: str, cells: int = 256) -> DataFrame:
    """Adds `name`: gapless positions from 0 among the rows of each key.

    Rows of a key are dealt to `cells` cells by a hash of `spread`, numbered inside their cell and shifted by the rows
    of the cells before it, so a key that holds a third of all rows still spreads over many tasks.
    """
    dealt = rows.withColumn("_cell", F.pmod(F.xxhash64(*spread), F.lit(cells)).cast("int"))
    before = Window.partitionBy(key).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(key, "_cell").agg(F.count(F.lit(1)).alias("_n"))
              .select(key, "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(key, "_cell").orderBy(*order)
    return (dealt.withColumn("_place", F.row_number().over(inside) - 1)
            .join(starts, [key, "_cell"])
            .withColumn(name, (F.col("_start") + F.col("_place")).cast("long"))
            .drop("_cell", "_place", "_start"))
