import os

from pyspark.sql import functions as F

from tillroll.plans import normalize as N
from tillroll.sources.tables import read_table


def test_normalized_tables_rejoin_to_valid_orders(spark, odd):
    flat = read_table(spark, odd, "flat_orders")
    t = N.normalize(flat)
    assert all(v == 0 for v in N.check_schema(t).values())
    orders = t["orders"]
    rejoined = (orders.join(t["customers"], "customer_id").join(t["products"], "product_id")
                .join(t["sales_reps"], "sales_rep_id"))
    assert rejoined.count() == orders.count()
    distinct = flat.dropDuplicates()
    singles = distinct.groupBy("order_id").count().where("count = 1").select("order_id")
    valid = distinct.join(singles, "order_id").where((F.col("quantity") > 0) & (F.col("unit_price") > 0))
    mine = orders.select("order_id", "quantity", F.col("order_unit_price").alias("unit_price"), "order_date")
    want = valid.select("order_id", "quantity", "unit_price", "order_date")
    assert mine.exceptAll(want).isEmpty() and want.exceptAll(mine).isEmpty()
    rejected = t["rejected_orders"].select("order_id").distinct().count()
    assert rejected + orders.count() == distinct.select("order_id").distinct().count()


def test_majority_spelling_with_ties(spark):
    rows = [("C1", "Ana ", "a@x", "Pune"), ("C1", "ANA", "a@x", None), ("C1", "Ana", "a@x", "  "),
            ("C1", "ANA", "A@X", "Delhi"), ("C2", "Bo", None, None)]
    flat = spark.createDataFrame(rows, "customer_id string, customer_name string, customer_email string, "
                                       "customer_city string")
    got = {r.customer_id: (r.customer_name, r.customer_email, r.customer_city)
           for r in N.resolve_customers(flat).collect()}
    # 'ANA' and 'Ana' both occur twice after trimming: the smaller in binary order wins.
    assert got == {"C1": ("ANA", "a@x", "Delhi"), "C2": ("Bo", None, None)}
