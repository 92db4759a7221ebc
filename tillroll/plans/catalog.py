"""Product catalogue jobs: ordered inserts, nested-field queries, promotions and layouts.

The collection is kept as Parquet snapshots.  Every job that changes it writes
a new snapshot folder and never overwrites the one it reads.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.documents import json_path_string, ordered_insert, set_on_first_match
from tillroll.session import work_dir
from tillroll.sources.files import write_partitioned
from tillroll.sources.tables import PRODUCT_DOCS

PROMO = T.StructType([
    T.StructField("discount_percent", T.IntegerType()), T.StructField("label", T.StringType()),
    T.StructField("valid_from", T.TimestampType()), T.StructField("valid_until", T.TimestampType()),
    T.StructField("promo_code", T.StringType()),
])


def insert_many_job(spark: SparkSession, docs_path: str, collection_path: str, report_path: str) -> DataFrame:
    """Ordered insert of every batch in ``docs_path`` into a new collection snapshot.

    Writes the collection (all document fields unchanged) and a per-batch report of
    inserted counts and first refused positions; returns the written collection.
    """
    docs = spark.read.schema(PRODUCT_DOCS).parquet(docs_path)
    inserted, report = ordered_insert(docs)
    inserted.select(*docs.columns).write.mode("overwrite").parquet(collection_path)
    report.write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(collection_path)


def collection(spark: SparkSession, base: str) -> DataFrame:
    """Build the collection from ``base``'s product_docs batches and return the written snapshot."""
    root = work_dir(spark, "catalog")
    return insert_many_job(spark, os.path.join(base, "product_docs.parquet"), os.path.join(root, "collection"),
                           os.path.join(root, "insert_report"))


def priced_above(docs: DataFrame, category: str = "Electronics", above: int = 20000) -> DataFrame:
    """Documents of ``category`` whose list price (not effective price) exceeds ``above``."""
    return docs.where((F.col("category") == F.lit(category)) & (F.col("price.amount") > F.lit(above))).select(
        "sku", "name", "brand", F.col("price.amount").alias("amount"),
        F.col("price.discount_percent").alias("discount_percent"),
        F.col("price.effective_price").alias("effective_price"),
        F.col("ratings.average").alias("rating_average"), F.col("stock.available").alias("available"))


def expiring_before(docs: DataFrame, category: str = "Groceries", before: str = "2025-01-01") -> DataFrame:
    """Documents whose text expiry date (specifications batch_info.expiry_date) sorts before ``before``."""
    expiry = json_path_string(F.col("specifications"), "$.batch_info.expiry_date")
    batch = json_path_string(F.col("specifications"), "$.batch_info.batch_number")
    return (docs.where(F.col("category") == F.lit(category))
            .select("sku", "name", "brand", expiry.alias("expiry_date"), batch.alias("batch_number"),
                    F.col("stock.quantity").alias("stock_quantity"))
            .where(F.col("expiry_date") < F.lit(before)))


def doc_priced_above(spark: SparkSession, base: str) -> DataFrame:
    return priced_above(collection(spark, base))


def doc_expiring_before(spark: SparkSession, base: str) -> DataFrame:
    return expiring_before(collection(spark, base))


def inserted_collection(spark: SparkSession, base: str) -> DataFrame:
    return collection(spark, base)


def default_promo(now: _dt.datetime) -> dict:
    return {"discount_percent": 10, "label": "Seasonal offer", "valid_from": now,
            "valid_until": now + _dt.timedelta(days=30), "promo_code": "SEASON10"}


def promo_update_job(spark: SparkSession, collection_path: str, new_snapshot_path: str, sku: str, promo: dict,
                     now: _dt.datetime) -> DataFrame:
    """Set ``promotional_discount`` and stamp ``updated_at`` on the first document with ``sku``.

    Writes the updated collection to ``new_snapshot_path`` (the snapshot read is left
    untouched) and returns the one-row matched/modified counts.
    """
    docs = spark.read.parquet(collection_path)
    promo_col = F.struct(*[F.lit(promo[f.name]).cast(f.dataType).alias(f.name) for f in PROMO.fields])
    updated, counts = set_on_first_match(docs, F.col("sku") == F.lit(sku),
                                         {"promotional_discount": promo_col,
                                          "updated_at": F.lit(now).cast("timestamp")})
    updated.write.mode("overwrite").parquet(new_snapshot_path)
    return counts


def promo_update(spark: SparkSession, base: str, sku: str | None = None,
                 now: _dt.datetime = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)) -> DataFrame:
    """Apply a promotion to ``base``'s collection; the default sku is that of the smallest document id."""
    docs = collection(spark, base)
    if sku is None:
        sku = docs.orderBy("_id").select("sku").first()[0]
    root = work_dir(spark, "promo")
    snapshot = docs.inputFiles()[0].rsplit("/", 1)[0]
    return promo_update_job(spark, snapshot, os.path.join(root, "collection"), sku, default_promo(now), now)


def layout_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Write the collection with one folder per category; count documents per category read back."""
    path = os.path.join(work_dir(spark, "layout"), "by_category")
    write_partitioned(collection(spark, base), path, ["category"], sort_by=[F.col("_id")])
    return spark.read.parquet(path).groupBy("category").agg(F.count(F.lit(1)).alias("n_documents"))


def layout_sorted_by_price(spark: SparkSession, base: str) -> DataFrame:
    """Write by category with files sorted by list price descending (nulls last); summarize read back."""
    path = os.path.join(work_dir(spark, "layout"), "by_category_price")
    write_partitioned(collection(spark, base), path, ["category"], sort_by=[F.col("price.amount").desc_nulls_last()])
    return spark.read.parquet(path).groupBy("category").agg(
        F.count(F.lit(1)).alias("n_documents"), F.max("price.amount").alias("max_amount"),
        F.min("price.amount").alias("min_amount"))
