"""Document collection operators: ordered inserts, path filters, projections, updates.

Documents are rows with struct columns for shared fields and a JSON text column
(``specifications``) whose keys vary by category; deep paths in it are read as
variants, with explicit type guards so a number stored as text never compares
as a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_path_string(json_text: Column, path: str) -> Column:
    """The string at ``path`` ('$.a.b') of a JSON text, null if missing, JSON null or not a string."""
    v = F.try_variant_get(F.try_parse_json(json_text), path, "variant")
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))


def ordered_insert(docs: DataFrame, id_col: str = "_id", batch_col: str = "batch_id",
                   pos_col: str = "batch_pos") -> tuple[DataFrame, DataFrame]:
    """Insert batches in order, each stopping at its first row whose id is already present.

    Returns (inserted documents, per-batch report with ``inserted`` and
    ``first_refused_pos``).

    Only rows whose id occurs more than once can be refused, so the batch cut
    positions are solved on those rows alone, by iterating to the unique fixed
    point: a batch's cut is the first of its rows whose id was inserted earlier,
    and a row is inserted when it lies before its batch's cut.  Each round is two
    aggregations and two joins over the repeated-id rows; the number of rounds is
    bounded by the longest chain of batches linked through shared ids.
    """
    rows = docs.select(F.col(id_col).alias("_id_"), F.col(batch_col).alias("_b"), F.col(pos_col).alias("_p"))
    repeated = rows.groupBy("_id_").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_id_")
    candidates = rows.join(repeated, "_id_", "left_semi").checkpoint(eager=True)
    cuts = candidates.sparkSession.createDataFrame([], "_b bigint, _cut int")
    while True:
        present = (candidates.join(cuts, "_b", "left")
                   .where(F.col("_cut").isNull() | (F.col("_p") < F.col("_cut"))))
        first = present.groupBy("_id_").agg(F.min(F.struct("_b", "_p")).alias("_first"))
        refused = candidates.join(first, "_id_").where(F.struct("_b", "_p") > F.col("_first"))
        new_cuts = refused.groupBy("_b").agg(F.min("_p").alias("_cut")).checkpoint(eager=True)
        changed = (new_cuts.alias("n").join(cuts.alias("o"), "_b", "full_outer")
                   .where(~F.col("n._cut").eqNullSafe(F.col("o._cut"))))
        cuts = new_cuts
        if changed.isEmpty():
            break
    kept = docs.join(cuts.withColumnRenamed("_b", batch_col), batch_col, "left")
    inserted = kept.where(F.col("_cut").isNull() | (F.col(pos_col) < F.col("_cut"))).drop("_cut")
    inserted = inserted.dropDuplicates([id_col])  # a document delivered twice at one position is stored once
    report = (docs.groupBy(batch_col).agg(F.count(F.lit(1)).alias("_rows"))
              .join(cuts.withColumnRenamed("_b", batch_col), batch_col, "left")
              .select(batch_col, F.coalesce("_cut", "_rows").cast("bigint").alias("inserted"),
                      F.col("_cut").alias("first_refused_pos")))
    return inserted, report


def set_on_first_match(docs: DataFrame, match: Column, updates: dict[str, Column],
                       id_col: str = "_id") -> tuple[DataFrame, DataFrame]:
    """Apply ``updates`` to the matching document with the smallest id; never insert.

    Returns (updated collection, one-row counts ``matched_count``, ``modified_count``,
    ``updated_id``).  A matched document counts as modified unless every updated
    field already held its new value.  The target is one aggregate row, broadcast
    into a single pass over the collection.
    """
    same = F.lit(True)
    for name, value in updates.items():
        same = same & (F.col(name).eqNullSafe(value) if name in docs.columns else F.lit(False))
    target = docs.where(match).agg(F.min(id_col).alias("_target"), F.min_by(same, F.col(id_col)).alias("_same"))
    joined = docs.join(F.broadcast(target.select("_target")), F.col(id_col) == F.col("_target"), "left")
    hit = F.col("_target").isNotNull()
    out = joined
    for name, value in updates.items():
        if name in docs.columns:
            out = out.withColumn(name, F.when(hit, value).otherwise(F.col(name)))
        else:
            out = out.withColumn(name, F.when(hit, value))
    counts = target.select(
        F.when(F.col("_target").isNotNull(), 1).otherwise(0).cast("bigint").alias("matched_count"),
        F.when(F.col("_target").isNotNull() & ~F.col("_same"), 1).otherwise(0).cast("bigint").alias("modified_count"),
        F.col("_target").alias("updated_id"))
    return out.drop("_target"), counts
