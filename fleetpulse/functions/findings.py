"""Building finding rows. Every rule family returns DataFrames of this one shape."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.schemas import FINDING_COLUMNS, FINDING_SCHEMA


def _lit_or_col(v, kind: str) -> Column:
    if isinstance(v, Column):
        return v.cast(kind)
    return F.lit(v).cast(kind)


def to_findings(df: DataFrame, check_id, priority, group, title, *, database=None, subject=None,
                details=None, details_int=None, check_date="check_date") -> DataFrame:
    """Project any DataFrame with a server_name column into finding rows."""
    return df.select(
        F.col("server_name").cast("string").alias("server_name"),
        (F.col(check_date) if isinstance(check_date, str) else check_date).cast("timestamp").alias("check_date"),
        _lit_or_col(check_id, "int").alias("check_id"),
        _lit_or_col(priority, "int").alias("priority"),
        _lit_or_col(group, "string").alias("findings_group"),
        _lit_or_col(title, "string").alias("finding"),
        _lit_or_col(database, "string").alias("database_name"),
        _lit_or_col(subject, "string").alias("subject"),
        _lit_or_col(details, "string").alias("details"),
        _lit_or_col(details_int, "long").alias("details_int"),
    )


def rule_findings(df: DataFrame, rules: list[tuple]) -> DataFrame:
    """The findings of many rules from one pass over df.

    A rule is (condition, check id, priority, group, title, options): a finding for each row on which the condition holds.
    The options are those of `to_findings`. All rules of a row are evaluated together, so their input is computed once.
    """
    kinds = {"database": "string", "subject": "string", "details": "string", "details_int": "long"}
    hits = []
    for condition, check_id, priority, group, title, options in rules:
        values = {"check_id": _lit_or_col(check_id, "int"), "priority": _lit_or_col(priority, "int"),
                  "group": _lit_or_col(group, "string"), "title": _lit_or_col(title, "string"),
                  **{k: _lit_or_col(options.get(k), kind) for k, kind in kinds.items()}}
        hits.append(F.when(condition, F.struct(*[v.alias(k) for k, v in values.items()])))
    hit = df.select("server_name", "check_date", F.explode(F.array_compact(F.array(*hits))).alias("_hit"))
    return to_findings(hit, F.col("_hit.check_id"), F.col("_hit.priority"), F.col("_hit.group"), F.col("_hit.title"),
                       **{k: F.col(f"_hit.{k}") for k in kinds})


def empty_findings(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FINDING_SCHEMA)


def union_findings(parts: list[DataFrame], spark: SparkSession | None = None) -> DataFrame:
    parts = [p.select(*FINDING_COLUMNS) for p in parts if p is not None]
    if not parts:
        return empty_findings(spark)
    return reduce(lambda a, b: a.unionByName(b), parts)


def with_suite(findings: DataFrame, suite: str) -> DataFrame:
    return findings.select(*FINDING_COLUMNS, F.lit(suite).alias("suite"))


def text(*parts) -> Column:
    """Concatenate text pieces and columns; a null column prints as an empty string."""
    return F.concat(*[F.coalesce(p.cast("string"), F.lit("")) if isinstance(p, Column) else F.lit(str(p))
                      for p in parts])
