"""Dense surrogate keys without a single-task global sort.

``row_number`` over an unpartitioned window moves every row into one task.  Here
rows are range-partitioned on the ordering, numbered within each partition, and
shifted by the row counts of the partitions before them.  The numbered rows are
checkpointed to reliable storage first, so a lost executor cannot renumber them
differently from the counts.  The only data joined back is one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root, work_dir


def _order_columns(order_by: list[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def assign_keys(df: DataFrame, order_by: list[Column | str], key: str, start: int = 0,
                partitions: int | None = None) -> DataFrame:
    """Add ``key`` = start + 1-based position of each row in ``order_by`` order.

    ``order_by`` must be a total order on the rows (end it with a unique column) for
    keys to be reproducible; strings sort in binary order, nulls first unless the
    column says otherwise.  ``start`` is the key before the first row (for example
    the largest key already issued).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order = _order_columns(order_by)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per partition: its first id and row count, then the rows before it.
    sizes = numbered.groupBy("_pid").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_first", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    base = F.lit(start)
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(key, (base + F.col("_off") + (F.col("_mid") - F.col("_first")) + 1).cast("bigint"))
        .drop("_pid", "_mid", "_first", "_off")
    )


def continue_keys(new_rows: DataFrame, existing: DataFrame, key: str, order_by: list[Column | str]) -> DataFrame:
    """Key rows not yet keyed, continuing after the largest key in ``existing``."""
    top = existing.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    return assign_keys(new_rows, order_by, key, start=int(top))


def rank_within(df: DataFrame, group: str, order_by: list[Column | str], name: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row within its ``group`` in ``order_by`` order.

    Equivalent to ``row_number()`` over a window partitioned by ``group``, but a
    large group is not gathered into one task: rows are range-partitioned on
    (group, order) so a group may span many partitions, numbered inside each, and
    shifted by the row counts of the group's earlier partitions.  ``order_by``
    must be a total order within a group for reproducible positions.

    The numbered rows are stored as Parquet, where sorted rows take little room.  So
    are the counts, so that joining them moves the rows only if the counts are many.
    """
    spark, stored = df.sparkSession, work_dir(df.sparkSession, "ranked")
    order = [F.col(group).asc_nulls_first(), *_order_columns(order_by)]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    numbered.write.parquet(f"{stored}/rows")
    numbered = spark.read.parquet(f"{stored}/rows")
    # One row per (partition, group) piece: its first id, its size and the rows of
    # the same group in earlier partitions.
    pieces = numbered.groupBy("_pid", group).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("_pid", group, "_first", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    offsets.write.parquet(f"{stored}/offsets")
    return (
        numbered.join(spark.read.parquet(f"{stored}/offsets"), ["_pid", group])
        .withColumn(name, (F.col("_off") + (F.col("_mid") - F.col("_first")) + 1).cast("int"))
        .drop("_pid", "_mid", "_first", "_off")
    )
