"""Rows that loads must not lose, on small tables made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tillroll.operators.documents import ordered_insert
from tillroll.plans import normalize, warehouse
from tillroll.sources.tables import RETAIL_TXNS


def test_sales_without_store_or_product_stay_in_the_fact(spark):
    sales = spark.createDataFrame([("t1", 20240101, "A", "P", "c"), ("t2", 20240101, None, "P", "c"), ("t3", 20240102, "A", None, "c")],
                                  "transaction_id string, date_key int, store_name string, product_name string, customer_id string")
    rest = [c for c in warehouse.FACT_COLUMNS if c not in (*sales.columns, "sale_id", "store_key", "product_key", "customer_key")]
    sales = sales.select("*", *(F.lit(1).alias(c) for c in rest))
    dims = [spark.createDataFrame([(name, 1)], f"{col} string, {key} bigint") for name, col, key in
            (("A", "store_name", "store_key"), ("P", "product_name", "product_key"), ("c", "customer_id", "customer_key"))]
    found = {r.transaction_id: (r.store_key, r.product_key) for r in warehouse.fact_sales(sales, *dims).collect()}
    assert found == {"t1": (1, 1), "t2": (None, 1), "t3": (1, None)}


def test_document_delivered_twice_is_inserted_once(spark):
    docs = spark.createDataFrame([("a", 1, 1, "x"), ("a", 1, 1, "x"), ("b", 1, 2, "y")], "_id string, batch_id bigint, batch_pos int, name string")
    inserted, _ = ordered_insert(docs, "_id", "batch_id", "batch_pos")
    assert sorted(r._id for r in inserted.collect()) == ["a", "b"]


def test_all_versions_of_a_conflicting_order_are_set_aside(spark, sf):
    flat = spark.read.parquet(f"{sf}/flat_orders.parquet")
    one = flat.filter("quantity > 0").limit(1).checkpoint()
    pair = one.unionByName(one.withColumn("quantity", F.col("quantity") + 1))
    assert normalize.normalize(pair)["rejected_orders"].count() == 2


def test_sale_that_arrives_after_its_date_was_loaded_reaches_the_fact(spark, tmp_path):
    sale = lambda i, day, units=1: (f"t{i}", day, "A", "P", "Electronics", "c1", units, 2.5)
    columns = "transaction_id string, date string, store_name string, product_name string, category string, customer_id string, units_sold int, unit_price double"

    def load(name, *sales):
        feed = spark.createDataFrame(list(sales), columns)
        given = [F.col(f.name).cast(f.dataType) if f.name in feed.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RETAIL_TXNS]
        feed.select(*given).write.parquet(str(tmp_path / name))
        dates = warehouse.daily_fact_load_job(spark, str(tmp_path / name), str(tmp_path / "out"))
        fact = spark.read.parquet(str(tmp_path / "out" / "fact_by_date"))
        return dates, sorted((r.transaction_id, r.units_sold) for r in fact.collect())

    first, second = sale(1, "2024-01-01"), sale(2, "2024-01-02")
    assert load("night1", first, second) == (2, [("t1", 1), ("t2", 1)])
    assert load("night2", first, second, sale(3, "2024-01-01")) == (1, [("t1", 1), ("t2", 1), ("t3", 1)])
    assert load("night3", first, second, sale(3, "2024-01-01", 4)) == (1, [("t1", 1), ("t2", 1), ("t3", 4)])
    assert load("night4", first, second, sale(3, "2024-01-01")) == (1, [("t1", 1), ("t2", 1), ("t3", 1)])
    assert load("night5", second, sale(3, "2024-01-01"), first)[0] == 0
