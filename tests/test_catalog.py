import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tillroll.operators.documents import json_path_string, set_on_first_match
from tillroll.plans import catalog


def test_json_path_string_type_guard(spark):
    # Made-up specification texts covering each shape of the expiry field.
    specs = [
        ('{"batch_info": {"expiry_date": "2024-05-01", "batch_number": "B1"}}', "2024-05-01", "B1"),
        ('{"batch_info": {"expiry_date": 20240501, "batch_number": 7}}', None, None),
        ('{"batch_info": {"expiry_date": null}}', None, None),
        ('{"batch_info": {}}', None, None),
        ('{"other": 1}', None, None),
        ('not json', None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(s,) for s, _, _ in specs], "s string")
    got = df.select(json_path_string(F.col("s"), "$.batch_info.expiry_date").alias("e"),
                    json_path_string(F.col("s"), "$.batch_info.batch_number").alias("b")).collect()
    assert [(r.e, r.b) for r in got] == [(e, b) for _, e, b in specs]


def test_expiring_before_compares_text(spark):
    rows = [("s1", "Groceries", '{"batch_info": {"expiry_date": "2024-12-31", "batch_number": "B1"}}'),
            ("s2", "Groceries", '{"batch_info": {"expiry_date": "31/12/2024"}}'),   # day-first text sorts after
            ("s3", "Groceries", '{"batch_info": {"expiry_date": "2025-01-01"}}'),   # equal: not before
            ("s4", "Clothing", '{"batch_info": {"expiry_date": "2020-01-01"}}'),
            ("s5", "Groceries", '{"weight": "1kg"}')]
    df = spark.createDataFrame(rows, "sku string, category string, specifications string").select(
        "*", F.lit("n").alias("name"), F.lit("b").alias("brand"),
        F.struct(F.lit(True).alias("available"), F.lit(5).alias("quantity")).alias("stock"))
    got = catalog.expiring_before(df).collect()
    assert [(r.sku, r.expiry_date, r.batch_number, r.stock_quantity) for r in got] == [("s1", "2024-12-31", "B1", 5)]


def test_first_match_update_counts(spark):
    docs = spark.createDataFrame([("b2", "X"), ("a1", "X"), ("c3", "Y")], "_id string, sku string")
    now = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    updated, counts = set_on_first_match(docs, F.col("sku") == "X", {"updated_at": F.lit(now)})
    assert [tuple(r) for r in counts.collect()] == [(1, 1, "a1")]
    stamped = {r._id for r in updated.where(F.col("updated_at").isNotNull()).collect()}
    assert stamped == {"a1"}
    _, none = set_on_first_match(docs, F.col("sku") == "Z", {"updated_at": F.lit(now)})
    assert [tuple(r) for r in none.collect()] == [(0, 0, None)]


def test_layout_prunes_other_categories(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "product_docs.parquet"))
    path = os.path.join(tempfile.mkdtemp(prefix="layout-"), "by_category")
    from tillroll.sources.files import write_partitioned
    write_partitioned(docs, path, ["category"], sort_by=[F.col("price.amount").desc_nulls_last()])
    one = spark.read.parquet(path).where(F.col("category") == "Groceries")
    files = [r[0] for r in one.select(F.input_file_name()).distinct().collect()]
    assert files and all("category=Groceries" in f for f in files)
    assert one.count() == docs.where(F.col("category") == "Groceries").count()
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(category" in plan and "= Groceries)" in plan


def test_filters_reach_the_scan(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "product_docs.parquet"))
    plan = catalog.priced_above(docs)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(category,Electronics)" in plan
    assert "GreaterThan(price.a" in plan            # nested predicate pushed (the plan text is abbreviated)
    # Only the needed columns are read; descriptions, images and specifications are pruned.
    assert "ReadSchema: struct<sku:string,category:string,name:string,brand:string,price:struct<amount:bigint" in plan
    assert "description" not in plan.split("ReadSchema")[1]
