"""Raw file readers (CSV, JSON arrays, Parquet) and storage layouts.

Readers take a path that may be a single file, a folder or a glob, so a source
split over many files is read in parallel.  Schemas are declared, never
inferred: inference costs an extra pass over the data and can change types
between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", header: bool = True) -> DataFrame:
    """CSV with a header row; quoted values may hold separators and quotes; empty fields are null."""
    return (spark.read.option("header", header).option("sep", sep).option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("mode", "FAILFAST").schema(schema).csv(path))


def read_json_arrays(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Files that each hold one top-level JSON array of objects, one row per element.

    Each file is parsed whole (a JSON array cannot be split), so a large source
    should arrive as many files; they are read in parallel.
    """
    return spark.read.option("multiLine", True).option("mode", "FAILFAST").schema(schema).json(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], sort_by: list[Column] | None = None,
                      mode: str = "overwrite", files_per_partition_value: int | None = None) -> None:
    """Write ``df`` laid out in one folder per value of ``partition_by``.

    With ``sort_by``, rows are range-partitioned on (partition columns, sort keys)
    and sorted within files, so each file covers a narrow key range and Parquet's
    row-group statistics let range filters skip files.  Range partitioning also
    splits a value that holds a large share of rows over many tasks.
    """
    n = files_per_partition_value or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if sort_by:
        keys = [*partition_by, *sort_by]
        df = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    df.write.mode(mode).partitionBy(*partition_by).parquet(path)
