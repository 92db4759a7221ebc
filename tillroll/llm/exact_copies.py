"""Exact copies among documents, found by comparing ever longer fingerprints.

Two texts are equal when they agree after all white space is deleted.  Rows are
grouped by length first, then by the hash of a short beginning; only texts that
still have company get a hash of the whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import SPACE, broadcast_if_small, stored, with_row

HEAD_CHARS = 256


def squeezed(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SPACE}]+", "")


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row of ``docs``.

    Of equal texts the row with the most code points stays, then the one with the
    smallest ``key`` (null last), then the first read, so that of rows repeated
    whole exactly one is kept.  Null texts equal empty ones.  Columns of ``docs``
    with the names of the three results are replaced; an empty table gives an empty
    result.  ``docs`` must be files or a stored frame, as it is read twice.
    """
    docs = with_row(docs.drop("keep_id", "group_size", "kept"))
    bare = squeezed(F.col(text))
    print_cols = {"_length": F.length(bare), "_head": F.xxhash64(F.substring(bare, 1, HEAD_CHARS))}

    prints = stored(docs.select(*(c.alias(n) for n, c in print_cols.items())))
    lengths = prints.groupBy("_length").count().filter("count > 1").select("_length")
    heads = stored(
        prints.join(lengths, "_length", "left_semi").groupBy("_length", "_head").count()
        .filter("count > 1").select("_length", "_head", F.lit(True).alias("_shared"))
    )
    hashed = (
        docs.withColumns(print_cols).join(broadcast_if_small(heads), ["_length", "_head"], "left")
        .withColumn("_full", F.when(F.col("_shared"), F.sha2(bare, 256)))
    )
    order = F.struct(
        (-F.length(F.coalesce(F.col(text), F.lit("")))).alias("chars"),
        F.col(key).isNull().alias("no_id"), F.col(key).alias("id"), F.col("_row").alias("row"),
    )
    groups = stored(
        hashed.filter(F.col("_full").isNotNull()).groupBy("_full")
        .agg(F.min(order).alias("_best"), F.count(F.lit(1)).alias("_size")).filter("_size > 1")
    )
    alone = F.col("_size").isNull()
    return (
        hashed.join(broadcast_if_small(groups), "_full", "left")
        .withColumns({
            "keep_id": F.when(alone, F.col(key)).otherwise(F.col("_best.id")),
            "group_size": F.coalesce("_size", F.lit(1).cast("bigint")),
            "kept": alone | (F.col("_best.row") == F.col("_row")),
        })
        .select(*(c for c in docs.columns if c != "_row"), "keep_id", "group_size", "kept")
    )


def without_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``mark_copies`` keeps, with their columns."""
    return mark_copies(docs, key, text).filter("kept").select(*docs.columns)
