"""Shards of bounded size by extendible hashing.

A row's place is a string of hash bits: 64 of its key, then 64 of its row number,
which only matter when one key alone outgrows a shard.  The directory starts with
one bucket for all rows; a bucket above the byte limit splits on its next bit, all
others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import broadcast_if_small, stored, with_row

SHARD_BYTES = 16 << 20
KEY_BYTES = 8
STEP = 12  # bits that one pass over the sizes can split on
PASSES = 10


def _bits(hashed: Column) -> Column:
    return F.lpad(F.bin(hashed), 64, "0")


def directory(sizes: DataFrame, limit: int) -> DataFrame:
    """(place, size) rows -> (cell, depth): the leading ``depth`` bits of a place in ``cell`` name its shard.

    Each pass sums the sizes below the buckets that are still too large, by their
    next bits.  A single row above the limit has a shard of its own.
    """
    found, rest = None, sizes
    for step in range(PASSES):
        width, known = STEP * (step + 1), STEP * step
        cells = stored(rest.groupBy(F.substring("place", 1, width).alias("cell")).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")))
        depths = F.explode(F.sequence(F.lit(known + 1 if step else 0), F.lit(width))).alias("depth")
        nodes = cells.select("cell", "size", "rows", depths).withColumn("node", F.expr("substring(cell, 1, depth)"))
        totals = nodes.groupBy("node", "depth").agg(F.sum("size").alias("size"), F.sum("rows").alias("rows"))
        fits = (F.col("size") <= limit) | (F.col("rows") == 1)
        depth = stored(nodes.select("cell", "node", "depth").join(totals.filter(fits).select("node", "depth"), ["node", "depth"])
                       .groupBy("cell").agg(F.min("depth").alias("depth")))
        found = depth if found is None else found.unionByName(depth)
        large = stored(cells.select("cell").join(depth, "cell", "left_anti"))
        if large.isEmpty():
            return found
        rest = rest.join(broadcast_if_small(large), F.substring("place", 1, width) == F.col("cell"), "left_semi")
    raise ValueError("rows cannot be told apart by their hashes")


def assign_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", limit: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard``, "s" and the hash bits that its rows share, and ``n_bytes``, the row's size.

    A row counts ``KEY_BYTES`` and its text in UTF-8 (null: none).  Every shard holds at
    most ``limit`` bytes, unless one row alone is larger.  Rows of one key lie together
    while they fit; null is a key like others.  Columns of ``docs`` named like a result
    are replaced, an empty table has no shards.  ``docs`` is read more than once and
    must be files or a stored frame.
    """
    docs = with_row(docs.drop("shard", "n_bytes")).withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + KEY_BYTES)
    docs = docs.withColumn("_place", F.concat(_bits(F.xxhash64(key)), _bits(F.xxhash64("_row"))))
    found = stored(directory(stored(docs.select(F.col("_place").alias("place"), F.col("n_bytes").alias("size"))), limit))
    widths = [r[0] for r in found.select(F.length("cell").alias("width")).distinct().collect()]
    # A place lies in one cell of one width; the wider cells refine those that were too large.
    cells = F.explode(F.array(*(F.substring("_place", 1, w) for w in widths or [0]))).alias("cell")
    if len(widths) > 1:
        placed = docs.select("_row", "_place", cells).join(broadcast_if_small(found), "cell").select("_row", "depth")
        docs = docs.join(broadcast_if_small(stored(placed)), "_row")
    else:
        docs = docs.join(broadcast_if_small(found), F.substring("_place", 1, (widths or [0])[0]) == F.col("cell")).drop("cell")
    return docs.withColumn("shard", F.expr("concat('s', substring(_place, 1, depth))")).drop("_row", "_place", "depth")


def write_shards(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", limit: int = SHARD_BYTES) -> None:
    """Write ``docs`` as Parquet, one folder ``shard=...`` with one file for each shard."""
    assign_shards(docs, key, text, limit).repartition("shard").write.partitionBy("shard").parquet(path)
