"""Lake queries: customer, order and line-item files joined in place.

Customers arrive as CSV, orders as JSON arrays and line items as Parquet; the
queries join them without staging.  Functions named ``*_files`` take file
locations; the others take a folder of Parquet tables (``base``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.money import half_up_quotient
from tillroll.operators import constraints as C
from tillroll.operators.keys import assign_keys, continue_keys
from tillroll.operators.tables import align_to_schema, top_k
from tillroll.sources.files import read_csv, read_json_arrays, read_parquet
from tillroll.sources.tables import LAKE_CUSTOMERS, LAKE_ORDER_LINES, LAKE_ORDERS, read_table
from tillroll.session import work_dir


# ---------------------------------------------------------------- readers

def read_customers_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, LAKE_CUSTOMERS)


def read_orders_json(spark: SparkSession, path: str) -> DataFrame:
    return read_json_arrays(spark, path, LAKE_ORDERS)


def read_orders_versions(spark: SparkSession, current_path: str, older_path: str,
                         renames: dict[str, str] | None = None) -> DataFrame:
    """Orders written under two schema versions, read as one table in the current schema.

    The older version names ``total_amount`` ``order_total`` (``renames`` maps old to
    new names) and lacks ``num_items``, which is backfilled with null.
    """
    renames = renames or {"order_total": "total_amount"}
    current = spark.read.schema(LAKE_ORDERS).parquet(current_path)
    older = align_to_schema(spark.read.parquet(older_path), LAKE_ORDERS, renames)
    return current.unionByName(older)


# ---------------------------------------------------------------- joins

def valid_lines(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct line items whose order exists and whose order's customer exists.

    Orders are joined to customers first (the smaller join), then line items to
    that result; the adaptive planner broadcasts a side only once its measured
    size is under the broadcast threshold.
    """
    known = (orders.join(customers.select("customer_id", F.col("name").alias("customer_name"), "city"), "customer_id")
             .select("order_id", "customer_id", "customer_name", "city", "order_date", "status"))
    return lines.dropDuplicates().join(known, "order_id")


def cross_format_lines(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per valid line with customer, order and product fields, by date and customer name."""
    v = valid_lines(customers, orders, lines)
    return (v.select("line_item_id", "customer_name", F.try_to_date(F.col("order_date")).alias("order_date"),
                     "product_name", "quantity", "category", "city", "order_id", "unit_price", "total_price", "status")
            .orderBy(F.asc_nulls_first("order_date"), "customer_name", "line_item_id"))


def cross_format_lines_files(spark: SparkSession, customers_csv: str, orders_json: str, lines_parquet: str) -> DataFrame:
    """The order-line report read straight from CSV, JSON-array and Parquet files."""
    return cross_format_lines(read_customers_csv(spark, customers_csv), read_orders_json(spark, orders_json),
                              read_parquet(spark, lines_parquet, LAKE_ORDER_LINES))


def busiest_customer_city(customers: DataFrame) -> DataFrame:
    """One-row frame: the city with the most customers (ties to the smallest name)."""
    counts = customers.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.min_by("city", F.struct((-F.col("_n")).alias("n"), F.col("city").alias("c"))).alias("city"))


def city_products(spark: SparkSession, base: str, city: str | None = None) -> DataFrame:
    """Distinct products bought by customers of ``city`` (default: the city with most customers)."""
    customers = read_table(spark, base, "lake_customers")
    if city is None:
        local = customers.join(busiest_customer_city(customers), "city")
    else:
        local = customers.where(F.col("city") == F.lit(city))
    v = valid_lines(local, read_table(spark, base, "lake_orders"), read_table(spark, base, "lake_order_lines"))
    return (v.select("customer_name", "city", "product_id", "product_name", "category", "unit_price").distinct()
            .orderBy("customer_name", "product_name", "product_id", "unit_price"))


# ---------------------------------------------------------------- customer reports

def orders_per_customer(spark: SparkSession, base: str) -> DataFrame:
    customers = read_table(spark, base, "lake_customers")
    counts = read_table(spark, base, "lake_orders").groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    return (customers.join(counts, "customer_id", "left")
            .select("customer_id", "name", "city", F.coalesce("_n", F.lit(0)).cast("bigint").alias("total_orders"))
            .orderBy(F.desc("total_orders"), "name", "customer_id"))


def _customer_values(spark: SparkSession, base: str) -> DataFrame:
    customers = read_table(spark, base, "lake_customers")
    per = read_table(spark, base, "lake_orders").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("total_order_value"))
    return customers.join(per, "customer_id").select(
        "customer_id", "name", "city", F.col("order_count").cast("bigint"), F.col("total_order_value").cast("bigint"),
        half_up_quotient(F.col("total_order_value"), F.col("order_count"), 2, num_scale=0, precision=30)
        .alias("avg_order_value"))


def top_customers(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The ``k`` customers with the highest stored order value (a top-k report)."""
    return top_k(_customer_values(spark, base), k, [F.desc("total_order_value"), F.asc("customer_id")])


def top_customers_with_ties(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Customers whose total is among the ``k`` largest distinct totals.

    The ranking window runs over one row per customer; the distinct totals that
    decide the cut are found first, so only qualifying customers are ranked.
    """
    values = _customer_values(spark, base)
    cut = values.select("total_order_value").distinct().orderBy(F.desc("total_order_value")).limit(k)
    kept = values.join(cut, "total_order_value", "left_semi")
    ranked = kept.withColumn("value_rank", F.dense_rank().over(Window.orderBy(F.desc("total_order_value"))).cast("int"))
    return ranked.select("customer_id", "name", "city", "order_count", "total_order_value", "avg_order_value",
                         "value_rank").orderBy("value_rank", "customer_id")


def orders_unknown_customers(spark: SparkSession, base: str) -> DataFrame:
    """Foreign-key check: order customer ids missing from the customer file."""
    return C.foreign_key_violations(read_table(spark, base, "lake_orders"), "customer_id",
                                    read_table(spark, base, "lake_customers"), "customer_id").select(
        "customer_id", F.col("n_rows").cast("bigint"))


def customer_keys(spark: SparkSession, base: str, existing: DataFrame | None = None) -> DataFrame:
    """Dense customer keys by signup date, then customer id (nulls first).

    With ``existing`` (customer_id, customer_key), keyed customers keep their key
    and the rest continue after the largest existing key in the same order.
    """
    customers = read_table(spark, base, "lake_customers").select("customer_id", "signup_date")
    order = [F.col("signup_date").asc_nulls_first(), F.col("customer_id").asc_nulls_first()]
    if existing is None:
        return assign_keys(customers, order, "customer_key").select("customer_id", "customer_key")
    fresh = customers.join(existing.select("customer_id"), "customer_id", "left_anti")
    new = continue_keys(fresh, existing, "customer_key", order).select("customer_id", "customer_key")
    return existing.select("customer_id", "customer_key").unionByName(new)


# ---------------------------------------------------------------- validated insert

LINE_ITEM_COLUMNS = [f.name for f in LAKE_ORDER_LINES.fields]


def declare_line_items(spark: SparkSession, path: str) -> None:
    """Create the empty typed line_items table at ``path`` if it does not exist yet."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        spark.createDataFrame([], LAKE_ORDER_LINES).write.parquet(path)


def validate_line_items(staged: DataFrame, table: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct staged rows with the first broken rule as ``reason`` (null when the row may be appended)."""
    rows = staged.dropDuplicates()
    same_id = Window.partitionBy("line_item_id")
    rows = rows.withColumn("_copies", F.count(F.lit(1)).over(same_id))
    in_table = table.select("line_item_id").distinct().withColumn("_in_table", F.lit(True))
    known = orders.select("order_id").distinct().withColumn("_order_ok", F.lit(True))
    rows = rows.join(in_table, "line_item_id", "left").join(known, "order_id", "left")
    any_null = F.lit(False)
    for c in LINE_ITEM_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    reason = (F.when(any_null, F.lit("null_column"))
              .when(F.col("_copies") > 1, F.lit("duplicate_key"))
              .when(F.col("_in_table").isNotNull(), F.lit("key_exists"))
              .when(F.col("_order_ok").isNull(), F.lit("unknown_order"))
              .when(~(F.col("quantity") > 0), F.lit("bad_quantity"))
              .when(~(F.col("unit_price") > 0), F.lit("bad_price")))
    return rows.withColumn("reason", reason).select(*LINE_ITEM_COLUMNS, "reason")


def insert_line_items(spark: SparkSession, staged: DataFrame, orders: DataFrame, table_path: str,
                      refused_path: str) -> DataFrame:
    """Validate staged rows against the table's constraints, then append the accepted ones.

    Refused rows are written to ``refused_path`` with their reason; accepted rows are
    appended in declared column order.  Validation is staged to reliable storage
    before the append, so the check and the write see the same rows.  Returns the
    appended rows.
    """
    declare_line_items(spark, table_path)
    table = spark.read.schema(LAKE_ORDER_LINES).parquet(table_path)
    checked = validate_line_items(staged, table, orders).checkpoint(eager=True)
    checked.where(F.col("reason").isNotNull()).write.mode("append").parquet(refused_path)
    accepted = checked.where(F.col("reason").isNull()).select(*LINE_ITEM_COLUMNS)
    accepted.write.mode("append").parquet(table_path)
    return accepted


def insert_validated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Append ``base``'s staged line items to a new declared line_items table; return the appended rows."""
    root = work_dir(spark, "line_items")
    return insert_line_items(spark, read_table(spark, base, "lake_order_lines"), read_table(spark, base, "lake_orders"),
                             os.path.join(root, "line_items"), os.path.join(root, "refused"))


# SQL statements (DuckDB dialect, tables as views under their names) for the
# customer reports; the tests compare the DataFrame results with them.

ORDERS_PER_CUSTOMER_SQL = """
SELECT c.customer_id, c.name, c.city, CAST(count(o.order_id) AS BIGINT) AS total_orders
FROM lake_customers c LEFT JOIN lake_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.name, c.city
ORDER BY total_orders DESC, c.name, c.customer_id
"""

_CUSTOMER_VALUES_SQL = """
SELECT c.customer_id, c.name, c.city, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(o.total_amount) AS BIGINT) AS total_order_value,
       CAST(sign(sum(o.total_amount)) * ((200 * abs(sum(o.total_amount)) + count(*)) // (2 * count(*)))
            AS DECIMAL(30, 0)) / 100 AS avg_order_value
FROM lake_customers c JOIN lake_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.name, c.city
"""

TOP_CUSTOMERS_SQL = f"""
SELECT customer_id, name, city, order_count, total_order_value, CAST(avg_order_value AS DECIMAL(30, 2)) AS avg_order_value
FROM ({_CUSTOMER_VALUES_SQL}) ORDER BY total_order_value DESC, customer_id LIMIT 3
"""

TOP_CUSTOMERS_WITH_TIES_SQL = f"""
SELECT * FROM (
  SELECT customer_id, name, city, order_count, total_order_value,
         CAST(avg_order_value AS DECIMAL(30, 2)) AS avg_order_value,
         CAST(dense_rank() OVER (ORDER BY total_order_value DESC) AS INTEGER) AS value_rank
  FROM ({_CUSTOMER_VALUES_SQL}))
WHERE value_rank <= 3 ORDER BY value_rank, customer_id
"""

ORDERS_UNKNOWN_CUSTOMERS_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS n_rows
FROM lake_orders o
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM lake_customers c WHERE c.customer_id = o.customer_id)
GROUP BY customer_id
"""


def status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per order status: orders, customers, stored order value, and distinct line items of those orders.

    Line items are pre-aggregated per order before the join, so the join sees one
    row per order.
    """
    orders = read_table(spark, base, "lake_orders")
    lines = (read_table(spark, base, "lake_order_lines").dropDuplicates()
             .groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"), F.sum("total_price").alias("_line_value")))
    return (orders.join(lines, "order_id", "left").groupBy("status")
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                 F.count_distinct("customer_id").cast("bigint").alias("customers"),
                 F.sum("total_amount").cast("bigint").alias("stored_value"),
                 F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("line_items"),
                 F.sum("_line_value").alias("line_value"))
            .orderBy(F.desc("orders"), "status"))

_VALID_LINES_SQL = """
SELECT l.*, o.customer_id, o.order_date, o.status, c.name AS customer_name, c.city
FROM (SELECT DISTINCT * FROM lake_order_lines) l
JOIN lake_orders o ON o.order_id = l.order_id
JOIN lake_customers c ON c.customer_id = o.customer_id
"""

CITY_PRODUCTS_SQL = f"""
WITH city AS (SELECT city FROM lake_customers WHERE city IS NOT NULL
              GROUP BY city ORDER BY count(*) DESC, city LIMIT 1)
SELECT DISTINCT customer_name, v.city, product_id, product_name, category, unit_price
FROM ({_VALID_LINES_SQL}) v JOIN city ON v.city = city.city
ORDER BY customer_name, product_name, product_id, unit_price
"""

CROSS_FORMAT_LINES_SQL = f"""
SELECT line_item_id, customer_name, TRY_CAST(order_date AS DATE) AS order_date, product_name, quantity, category, city,
       order_id, unit_price, total_price, status
FROM ({_VALID_LINES_SQL}) ORDER BY order_date NULLS FIRST, customer_name, line_item_id
"""

VALIDATED_LINES_SQL = """
WITH d AS (SELECT DISTINCT * FROM lake_order_lines),
c AS (SELECT *, count(*) OVER (PARTITION BY line_item_id) AS copies FROM d)
SELECT line_item_id, order_id, product_id, product_name, category, quantity, unit_price, total_price
FROM c
WHERE copies = 1 AND line_item_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL
  AND product_name IS NOT NULL AND category IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
  AND total_price IS NOT NULL AND quantity > 0 AND unit_price > 0
  AND EXISTS (SELECT 1 FROM lake_orders o WHERE o.order_id = c.order_id)
"""

CUSTOMER_KEYS_SQL = """
SELECT customer_id, CAST(row_number() OVER (ORDER BY signup_date NULLS FIRST, customer_id NULLS FIRST) AS BIGINT)
       AS customer_key
FROM lake_customers
"""

CUSTOMER_FILE_SQL = "SELECT customer_id, name, city, signup_date, email FROM lake_customers"

ORDER_FILES_SQL = "SELECT order_id, customer_id, order_date, status, total_amount, num_items FROM lake_orders"

ORDER_VERSIONS_SQL = """
SELECT order_id, customer_id, order_date, status, total_amount,
       CASE WHEN order_date IS NULL OR order_date < '2024-01-01' THEN NULL ELSE num_items END AS num_items
FROM lake_orders
"""

STATUS_SUMMARY_SQL = """
WITH l AS (SELECT order_id, count(*) AS n, sum(total_price) AS v FROM (SELECT DISTINCT * FROM lake_order_lines)
           GROUP BY order_id)
SELECT o.status, CAST(count(*) AS BIGINT) AS orders, CAST(count(DISTINCT o.customer_id) AS BIGINT) AS customers,
       CAST(sum(o.total_amount) AS BIGINT) AS stored_value, CAST(coalesce(sum(l.n), 0) AS BIGINT) AS line_items,
       sum(l.v) AS line_value
FROM lake_orders o LEFT JOIN l USING (order_id) GROUP BY o.status ORDER BY orders DESC, o.status
"""
