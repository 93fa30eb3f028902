"""Writing job outputs: result tables, quarantine tables and topic folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> str:
    """Write ``df`` as parquet at ``path`` (replacing what a failed attempt left) and return the path."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` and return the written table, which also cuts the lineage."""
    write_table(df, path, partition_by)
    return spark.read.parquet(path)
