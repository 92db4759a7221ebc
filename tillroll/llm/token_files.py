"""Token ids in Parquet files laid out for selective reads.

Each document is a row with its ids as a list column.  Ids are dictionary-encoded,
document numbers and counts delta-encoded; rows lie in ascending document order in
row groups of a set size, and the page indexes that Parquet keeps let a reader fetch
the counts alone, or the ids of a few documents.
"""

from __future__ import annotations

import os
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillroll.llm.byte_pairs import byte_pair_encoder
from tillroll.llm.common import broadcast_if_small, stored
from tillroll.session import ship_package

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10


def tokenize(docs: DataFrame, definition: str, end_id: int, text: str = "text") -> DataFrame:
    """Add ``ids``: those of the whole text (null: empty), then ``end_id``.

    ``definition`` is the JSON of a byte-level BPE tokenizer; the names of its
    special tokens stand for these in texts.  A column of ``docs`` named ``ids`` is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder, _ = byte_pair_encoder(shared.value)
        ids, starts = array("i"), [0]
        for value in texts:
            ids.extend(encoder.encode(value.as_py() or "", allowed_special="all"))
            ids.append(end_id)
            starts.append(len(ids))
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))

    return docs.withColumn("ids", encode(F.col(text)))


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int, key: str = "doc_id",
                 row_group_bytes: int = ROW_GROUP_BYTES, page_bytes: int = PAGE_BYTES) -> None:
    """Write (``key``, n_tokens, ids) for every row of ``docs``, in ascending order of ``key``, nulls first.

    Rows repeated whole are written as often as they occur; an empty table gives files without rows.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(key, "text").repartitionByRange(parts, key).sortWithinPartitions(key)
    (
        tokenize(ordered, definition, end_id).select(key, F.size("ids").cast("bigint").alias("n_tokens"), "ids")
        .write.option("parquet.writer.version", "v2")
        .option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes)
        .option(f"parquet.enable.dictionary#{key}", "false").option("parquet.enable.dictionary#n_tokens", "false")
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id", value: Column | None = None) -> DataFrame:
    """(``key``, n_tokens, start, ids) of the rows that ``write_tokens`` wrote; ``start`` counts the ids in all documents before.

    ``value``, an expression over ``ids``, takes their place: it is worked out where the
    files are read, so that only its result is moved.  Starts come from the counts: one
    sum per file, then running sums inside it.
    """
    rows = spark.read.parquet(path)
    place = {"_file": F.col("_metadata.file_name"), "_at": F.col("_metadata.row_index")}
    before = (Window.unboundedPreceding, -1)
    total = lambda column, window: F.coalesce(F.sum(column).over(window.rowsBetween(*before)), F.lit(0))
    files = stored(rows.groupBy(place["_file"].alias("_file")).agg(F.sum("n_tokens").alias("_sum")))
    files = files.select("_file", total("_sum", Window.orderBy("_file")).alias("_of_file"))
    rows = rows.select(key, "n_tokens", F.col("ids") if value is None else value, *(c.alias(n) for n, c in place.items()))
    rows = rows.withColumn("start", total("n_tokens", Window.partitionBy("_file").orderBy("_at")))
    return rows.join(broadcast_if_small(files), "_file").withColumn("start", F.col("start") + F.col("_of_file")).drop("_file", "_at", "_of_file")


@F.arrow_udf(LongType())
def ids_checksum(ids: pa.Array) -> pa.Array:
    """CRC-32 of each list's ids as little-endian 4-byte integers."""
    starts, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4", copy=False)
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.int64())


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer's JSON, from ``folder`` or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
