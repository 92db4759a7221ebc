"""Steps shared by the corpus operators: row numbers, size-checked broadcasts and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root, work_dir

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"\x20\x09-\x0D"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that a lost executor costs no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared work folder and read back; compressed, for wide rows."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """``df`` (stored, narrow rows) marked for broadcasting if it has at most ``max_rows`` rows.

    A larger one is returned as it is and joined by a shuffle; the result is the same.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def with_row(df: DataFrame, name: str = "_row") -> DataFrame:
    """Add a number that tells apart rows repeated whole.

    Numbers agree between two reads of the same files or stored frame, not between
    two runs of a shuffle.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def running_total(rows: DataFrame, group: str, order: str, amount: Column, name: str, content: str | None = None) -> DataFrame:
    """Add ``name`` = sum of ``amount`` over the rows before each row of its ``group``, in a pseudorandom order.

    The order is that of a hash of ``order``, a column unique within the group, or that of
    the hash in column ``content``, where ``order`` only parts rows with equal hashes.
    Two levels of hash ranges (4,096 each) carry the sums, so that a group holding
    most rows still spreads over all tasks.
    """
    spot = F.xxhash64(F.col(order)) if content is None else F.col(content)
    rows = rows.withColumns({
        "_amount": amount.cast("bigint"), "_spot": spot,
        "_high": F.shiftrightunsigned(spot, 52), "_low": F.shiftrightunsigned(spot, 40).bitwiseAND(4095),
    })
    low = rows.groupBy(group, "_high", "_low").agg(F.sum("_amount").alias("_sum"))
    high = low.groupBy(group, "_high").agg(F.sum("_sum").alias("_sum"))

    def before(*keys: str):
        return Window.partitionBy(*keys)

    unbounded = (Window.unboundedPreceding, -1)
    high = high.select(group, "_high", F.coalesce(F.sum("_sum").over(
        before(group).orderBy("_high").rowsBetween(*unbounded)), F.lit(0)).alias("_of_high"))
    low = low.select(group, "_high", "_low", F.coalesce(F.sum("_sum").over(
        before(group, "_high").orderBy("_low").rowsBetween(*unbounded)), F.lit(0)).alias("_of_low"))
    inner = F.coalesce(F.sum("_amount").over(
        before(group, "_high", "_low").orderBy("_spot", order).rowsBetween(*unbounded)), F.lit(0))
    return (
        rows.withColumn(name, inner)
        .join(low, [group, "_high", "_low"]).join(high, [group, "_high"])
        .withColumn(name, F.col(name) + F.col("_of_low") + F.col("_of_high"))
        .drop("_amount", "_spot", "_high", "_low", "_of_low", "_of_high")
    )
