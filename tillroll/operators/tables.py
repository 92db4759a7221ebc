"""General table operators used by the reports and loads.

Each is a thin composition of DataFrame operations with the semantics spelled out
(tie-breaking, null handling, rejection of unresolved keys), so jobs state their
intent once and Catalyst still sees one declarative plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.money import half_up_quotient
from tillroll.functions.text import blank_to_null


def top_k(df: DataFrame, k: int, order_by: list[Column], ties: str = "none", rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order.

    ``ties="none"`` cuts at exactly k rows (end ``order_by`` with a unique column for
    a stable cut; planned as a single top-k sort).  ``ties="rank"`` keeps every row
    whose rank (ties share, gaps follow) is within k, ``ties="dense"`` every row
    among the k largest distinct values of the first ordering column; both rank
    over ``df``, so give them one row per entity (an aggregate).
    """
    if ties == "none":
        return df.orderBy(*order_by).limit(k)
    fn = {"rank": F.rank, "dense": F.dense_rank}[ties]
    name = rank_col or "_rank"
    ranked = df.withColumn(name, fn().over(Window.orderBy(*order_by)).cast("int"))
    out = ranked.where(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def period_change(df: DataFrame, value: str, order_by: list[str], partition_by: list[str] | None = None,
                  prefix: str = "prev_", scale: int = 2) -> DataFrame:
    """Add the previous row's ``value``, the change and the percent change (half-up, ``scale`` places).

    The previous row is the previous row present, not the previous calendar period;
    gaps are not filled.  Percent change is null when the previous value is null or 0.
    ``value`` must be a decimal with ``scale`` places.
    """
    w = Window.orderBy(*order_by) if not partition_by else Window.partitionBy(*partition_by).orderBy(*order_by)
    value_type = df.schema[value].dataType
    prev = F.lag(value, 1).over(w)
    out = df.withColumn(f"{prefix}{value}", prev.cast(value_type))
    change_type = T.DecimalType(min(38, value_type.precision + 1), value_type.scale)
    change = (F.col(value) - F.col(f"{prefix}{value}")).cast(change_type)
    out = out.withColumn("change_amount", change)
    pct = half_up_quotient(F.col("change_amount") * 100, F.col(f"{prefix}{value}"), scale, num_scale=value_type.scale,
                           den_scale=value_type.scale, precision=38)
    return out.withColumn("change_pct", pct)


def union_all(*frames: DataFrame) -> DataFrame:
    """Stack results by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def apply_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add each omitted column with its default; a column that is present keeps its values, nulls included."""
    for name, value in defaults.items():
        if name not in df.columns:
            df = df.withColumn(name, value)
    return df


def resolve_keys(df: DataFrame, dim: DataFrame, on: str, key: str) -> tuple[DataFrame, DataFrame]:
    """Replace business key ``on`` by surrogate ``key`` from ``dim``; return (resolved, unresolved rows).

    One left join per dimension; rows whose business key has no dimension row are
    returned separately instead of being given a null key.
    """
    lookup = dim.select(on, F.col(key).alias("_key"))
    joined = df.join(lookup, on, "left")
    resolved = joined.where(F.col("_key").isNotNull()).withColumnRenamed("_key", key)
    missing = joined.where(F.col("_key").isNull()).drop("_key")
    return resolved, missing


def impute_by_key(df: DataFrame, key: str, col: str) -> DataFrame:
    """Fill blank ``col`` values from the key's other rows when they name exactly one value.

    Values are trimmed; keys with no value or several distinct values stay unfilled.
    """
    mapping = (df.groupBy(key).agg(F.count_distinct(blank_to_null(F.col(col))).alias("_k"),
                                   F.min(blank_to_null(F.col(col))).alias("_v"))
               .select(key, F.when(F.col("_k") == 1, F.col("_v")).alias("_fill")))
    return (df.join(mapping, key, "left")
            .withColumn(col, F.coalesce(blank_to_null(F.col(col)), F.col("_fill"))).drop("_fill"))


def entities_lost(df: DataFrame, key: str, purge: Column) -> DataFrame:
    """Keys all of whose rows satisfy ``purge``: deleting those rows would lose the entity."""
    return (df.groupBy(key).agg(F.bool_and(F.coalesce(purge, F.lit(False))).alias("_all"),
                                F.count(F.lit(1)).alias("purged_rows"))
            .where("_all").drop("_all"))


def entities_without_rows(entities: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Entities that have no row in ``df`` (a flat table cannot hold them)."""
    return entities.join(df.select(key).distinct(), key, "left_anti")


def align_to_schema(df: DataFrame, schema: T.StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename old columns, then select ``schema``'s columns in order, backfilling missing ones with null."""
    for old, new in (renames or {}).items():
        if old in df.columns:
            df = df.withColumnRenamed(old, new)
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])
