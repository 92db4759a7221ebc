"""Majority (most frequent) values per key, with deterministic tie-breaks.

Both steps are hash aggregations with map-side partial aggregation, so a key that
holds a third of all rows is pre-combined in every task before the shuffle and
never gathered into one task as a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def majority_value(df: DataFrame, keys: list[str], value: Column | str, name: str,
                   ties: str = "smallest", order_value: Column | None = None) -> DataFrame:
    """One row per key with the most frequent non-null ``value`` as column ``name``.

    ``ties`` chooses among equally frequent values: "smallest" or "largest" in the
    value's own order (binary order for strings).  ``order_value``, when given, is an
    alternative expression to break ties on (for example a lower-cased spelling).
    Keys whose values are all null get no row; join back with a left join.
    """
    v = F.col(value) if isinstance(value, str) else value
    tie = v if order_value is None else order_value
    counted = (
        df.select(*keys, v.alias("_v"), tie.alias("_t"))
        .where(F.col("_v").isNotNull())
        .groupBy(*keys, "_v", "_t")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    tie_col = F.col("_t") if ties == "smallest" else None
    if ties == "smallest":
        pick = F.min_by(F.col("_v"), F.struct((-F.col("_n")).alias("n"), tie_col.alias("t")))
    elif ties == "largest":
        pick = F.max_by(F.col("_v"), F.struct(F.col("_n").alias("n"), F.col("_t").alias("t")))
    else:
        raise ValueError(f"unknown tie rule {ties!r}")
    return counted.groupBy(*keys).agg(pick.alias(name))


def majority_columns(df: DataFrame, key: str, columns: dict[str, Column], ties: str = "smallest") -> DataFrame:
    """Majority value of several attributes per key, one row per distinct key.

    ``columns`` maps output names to value expressions (ties go to the smallest
    value); keys without any value for an attribute get null for it.  Each
    attribute is counted in one pass over ``(key, attribute, value)`` triples, so
    the input is scanned once; null values are counted too but lose every vote, so
    every key keeps its row without a separate key list.
    """
    if ties != "smallest":
        raise ValueError("majority_columns breaks ties to the smallest value")
    names = list(columns)
    stacked = df.select(
        F.col(key),
        F.explode(F.array(*[F.struct(F.lit(n).alias("attr"), columns[n].cast("string").alias("val"))
                             for n in names])).alias("_kv"),
    ).select(key, F.col("_kv.attr").alias("_attr"), F.col("_kv.val").alias("_val"))
    counted = stacked.groupBy(key, "_attr", "_val").agg(F.count(F.lit(1)).alias("_n"))
    vote = F.struct(F.col("_val").isNull().alias("missing"), (-F.col("_n")).alias("n"), F.col("_val").alias("v"))
    best = counted.groupBy(key, "_attr").agg(F.min_by("_val", vote).alias("_best"))
    return best.groupBy(key).pivot("_attr", names).agg(F.first("_best")).select(key, *names)
