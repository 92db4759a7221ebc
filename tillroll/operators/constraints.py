"""Integrity constraints checked in bulk.

Each check returns the violating rows (an empty result means the constraint
holds), so a load can refuse or quarantine rows before it writes.  Every check is
one scan plus at most one aggregation or anti join; none collects rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Key values that are null (in any key column) or held by more than one row.

    All null keys form one group; output: the key columns and ``n_rows``.
    """
    any_null = F.lit(False)
    for c in key_cols:
        any_null = any_null | F.col(c).isNull()
    keyed = df.select(*[F.when(~any_null, F.col(c)).alias(c) for c in key_cols], any_null.alias("_null"))
    counted = keyed.groupBy(*key_cols, "_null").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.where(F.col("_null") | (F.col("n_rows") > 1)).drop("_null")


def unique_violations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Non-null values of ``cols`` held by more than one row, with ``n_rows``."""
    present = df
    for c in cols:
        present = present.where(F.col(c).isNotNull())
    return present.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per column: ``column_name`` and ``null_rows``, computed in a single pass."""
    cols = cols or df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows"))
                                  for c in cols]))
    return counts.select(stacked.alias("_s")).select("_s.*")


def not_null_violations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where any required column is null."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def foreign_key_violations(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-null child key values with no equal parent value, with ``n_rows``.

    The child is pre-aggregated to one row per key before the anti join, so the
    shuffle carries distinct keys, not child rows.
    """
    counted = (child.where(F.col(child_key).isNotNull())
               .groupBy(child_key).agg(F.count(F.lit(1)).alias("n_rows")))
    parents = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull())
    return counted.join(parents, counted[child_key] == parents["_pk"], "left_anti")


def predicate_violations(df: DataFrame, condition: Column | str) -> DataFrame:
    """Rows for which the condition is false; unknown (null) passes, as in SQL CHECK."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return df.where(~F.coalesce(cond, F.lit(True)))


def length_violations(df: DataFrame, max_lengths: dict[str, int]) -> DataFrame:
    """Per column: ``column_name``, ``max_length`` and ``violating_rows`` (longer values).

    Lengths count characters, surrounding white space included; nulls pass.
    """
    counts = df.agg(*[F.count_if(F.length(F.col(c)) > n).alias(c) for c, n in max_lengths.items()])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(n).cast("int").alias("max_length"),
                 F.col(c).cast("bigint").alias("violating_rows"))
        for c, n in max_lengths.items()]))
    return counts.select(stacked.alias("_s")).select("_s.*")


def functional_dependency_violations(df: DataFrame, lhs: str, rhs: str) -> DataFrame:
    """Left-hand values that show more than one distinct non-null right-hand value.

    Output: ``lhs``, ``distinct_values`` and ``n_rows`` (all rows of that value).
    """
    return (
        df.groupBy(lhs)
        .agg(F.count_distinct(F.col(rhs)).alias("distinct_values"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("distinct_values") > 1)
    )


def count_violations(checks: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several violation frames, computed in one Spark job.

    The per-check counts are stacked into one small result, so independent checks
    run as parallel stages of a single job instead of one job each.
    """
    if not checks:
        return {}
    parts = [df.agg(F.lit(name).alias("check"), F.count(F.lit(1)).alias("n")) for name, df in checks.items()]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return {r["check"]: int(r["n"]) for r in stacked.collect()}
