"""Reports over the normalized order schema, and anomaly checks on the flat export.

All reports read the flat export and derive the normalized relations from it
(see ``tillroll.plans.normalize``), so they follow one definition of a valid order.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import constraints as C
from tillroll.operators.majority import majority_value
from tillroll.operators.tables import entities_lost, entities_without_rows, top_k
from tillroll.functions.text import blank_to_null
from tillroll.plans.normalize import (NORMALIZED_ORDERS_SQL, RESOLVED_CUSTOMERS_SQL, RESOLVED_PRODUCTS_SQL, distinct_rows,
                                     resolve_customers, resolve_products, valid_orders)
from tillroll.sources.tables import read_table


def _flat(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "flat_orders")


def busiest_city(customers: DataFrame) -> DataFrame:
    """One-row frame: the resolved city with the most customers (ties to the smallest name)."""
    counts = customers.where(F.col("customer_city").isNotNull()).groupBy("customer_city").agg(
        F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.min_by("customer_city", F.struct((-F.col("_n")).alias("n"), F.col("customer_city").alias("c")))
                      .alias("customer_city"))


def city_customer_value(spark: SparkSession, base: str, city: str | None = None) -> DataFrame:
    """Every resolved customer of ``city`` with the total value of their valid orders (0.00 if none).

    When no city is given, the city with the most customers is reported; it is
    chosen inside the same plan, without a separate job.
    """
    flat = _flat(spark, base)
    customers = resolve_customers(flat)
    if city is None:
        local = customers.join(busiest_city(customers), "customer_city")
    else:
        local = customers.where(F.col("customer_city") == F.lit(city))
    orders = valid_orders(flat)
    totals = orders.groupBy("customer_id").agg(F.sum(F.col("quantity") * F.col("order_unit_price")).alias("_total"))
    return (
        local.join(totals, "customer_id", "left")
        .select("customer_id", "customer_name", "customer_email",
                F.coalesce(F.col("_total"), F.lit(Decimal("0.00"))).cast("decimal(31,2)").alias("total_order_value"))
        .orderBy(F.desc("total_order_value"), "customer_id")
    )


def top_products(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The ``k`` products with the largest quantity sold over valid orders (a top-k report)."""
    flat = _flat(spark, base)
    sold = valid_orders(flat).groupBy("product_id").agg(F.sum("quantity").alias("total_quantity_sold"))
    names = resolve_products(flat).select("product_id", "product_name")
    return (
        sold.join(names, "product_id", "left")
        .select("product_id", "product_name", F.col("total_quantity_sold").cast("bigint"))
        .transform(lambda d: top_k(d, k, [F.desc("total_quantity_sold"), F.asc_nulls_last("product_name"),
                                          F.asc("product_id")]))
    )


def rep_customers(spark: SparkSession, base: str) -> DataFrame:
    """Distinct customers per rostered sales rep over valid orders, 0 for idle reps."""
    roster = read_table(spark, base, "rep_roster")
    handled = valid_orders(_flat(spark, base)).groupBy("sales_rep_id").agg(
        F.count_distinct("customer_id").alias("_n"))
    return (
        roster.join(handled, "sales_rep_id", "left")
        .select("sales_rep_id", "sales_rep_name", "sales_rep_email",
                F.coalesce("_n", F.lit(0)).cast("bigint").alias("unique_customers_handled"))
        .orderBy(F.desc("unique_customers_handled"), "sales_rep_name", "sales_rep_id")
    )


def large_orders(spark: SparkSession, base: str, above: Decimal = Decimal("10000.00")) -> DataFrame:
    """Valid orders worth strictly more than ``above``, with customer and product names."""
    flat = _flat(spark, base)
    value = F.col("quantity") * F.col("order_unit_price")
    big = valid_orders(flat).withColumn("order_total_value", value.cast("decimal(21,2)")).where(
        F.col("order_total_value") > F.lit(above).cast("decimal(21,2)"))
    customers = resolve_customers(flat).select("customer_id", "customer_name")
    products = resolve_products(flat).select("product_id", "product_name")
    return (
        big.join(customers, "customer_id", "left").join(products, "product_id", "left")
        .select("order_id", "order_date", "customer_name", "product_name", "quantity", "order_unit_price",
                "order_total_value")
        .orderBy(F.desc("order_total_value"), "order_id")
    )


def never_ordered(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue products with no valid order."""
    catalog = read_table(spark, base, "product_catalog")
    ordered = valid_orders(_flat(spark, base)).select("product_id").distinct()
    return (catalog.join(ordered, "product_id", "left_anti")
            .select("product_id", "product_name", "category", "unit_price").orderBy("product_id"))


def rep_address_dependency(spark: SparkSession, base: str, lhs: str = "sales_rep_id",
                           rhs: str = "office_address") -> DataFrame:
    """Values of ``lhs`` that map to more than one ``rhs`` value (functional dependency breaks)."""
    return C.functional_dependency_violations(_flat(spark, base), lhs, rhs).select(
        lhs, F.col("distinct_values").cast("bigint"), F.col("n_rows").cast("bigint"))


def update_anomalies(spark: SparkSession, base: str, key: str = "sales_rep_id",
                     attribute: str = "office_address") -> DataFrame:
    """Distinct rows whose ``attribute`` differs from the majority value of their ``key``."""
    rows = distinct_rows(_flat(spark, base))
    majority = majority_value(rows, [key], attribute, "majority_value")
    return (rows.where(F.col(attribute).isNotNull()).join(majority, key)
            .where(F.col(attribute) != F.col("majority_value"))
            .select("order_id", key, attribute, "majority_value"))


def delete_anomalies(spark: SparkSession, base: str, cutoff: _dt.date = _dt.date(2024, 1, 1)) -> DataFrame:
    """Products whose every row would be purged by deleting orders dated before ``cutoff``."""
    rows = distinct_rows(_flat(spark, base))
    purged = entities_lost(rows, "product_id", F.col("order_date") < F.lit(cutoff))
    names = majority_value(rows, ["product_id"], blank_to_null(F.col("product_name")), "product_name")
    return (purged.join(names, "product_id", "left")
            .select("product_id", "product_name", F.col("purged_rows").cast("bigint")))


def insert_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Rostered reps that appear on no flat order row, so the export cannot hold them."""
    roster = read_table(spark, base, "rep_roster")
    return (entities_without_rows(roster, _flat(spark, base), "sales_rep_id")
            .select("sales_rep_id", "sales_rep_name").orderBy("sales_rep_id"))


def order_key_violations(spark: SparkSession, base: str, key_cols: list[str] | None = None) -> DataFrame:
    """Primary-key check of the flat export's ``order_id`` (or other key columns)."""
    key_cols = key_cols or ["order_id"]
    return C.primary_key_violations(_flat(spark, base), key_cols).select(*key_cols, F.col("n_rows").cast("bigint"))


def customer_email_violations(spark: SparkSession, base: str) -> DataFrame:
    """Unique-key check of ``customer_email`` in the resolved customers relation."""
    customers = resolve_customers(_flat(spark, base))
    return C.unique_violations(customers, ["customer_email"]).select("customer_email", F.col("n_rows").cast("bigint"))


# SQL statements (DuckDB dialect, tables as views under their names) stating what
# some of these reports return; the tests compare the DataFrame results with them.

VALID_ORDERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM flat_orders)
SELECT order_id, any_value(customer_id) AS customer_id, any_value(product_id) AS product_id,
       any_value(sales_rep_id) AS sales_rep_id
FROM d GROUP BY order_id
HAVING count(*) = 1 AND bool_and(quantity > 0) AND bool_and(unit_price > 0)
"""

REP_CUSTOMERS_SQL = f"""
WITH v AS ({VALID_ORDERS_SQL})
SELECT r.sales_rep_id, r.sales_rep_name, r.sales_rep_email,
       CAST(count(DISTINCT v.customer_id) AS BIGINT) AS unique_customers_handled
FROM rep_roster r LEFT JOIN v ON v.sales_rep_id = r.sales_rep_id
GROUP BY r.sales_rep_id, r.sales_rep_name, r.sales_rep_email
ORDER BY unique_customers_handled DESC, sales_rep_name, sales_rep_id
"""

NEVER_ORDERED_SQL = f"""
WITH v AS ({VALID_ORDERS_SQL})
SELECT c.product_id, c.product_name, c.category, c.unit_price
FROM product_catalog c
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.product_id = c.product_id)
ORDER BY c.product_id
"""

REPS_WITHOUT_ORDERS_SQL = """
SELECT r.sales_rep_id, r.sales_rep_name
FROM rep_roster r
WHERE NOT EXISTS (SELECT 1 FROM flat_orders f WHERE f.sales_rep_id = r.sales_rep_id)
ORDER BY r.sales_rep_id
"""

REP_ADDRESS_DEPENDENCY_SQL = """
SELECT sales_rep_id, CAST(count(DISTINCT office_address) AS BIGINT) AS distinct_values,
       CAST(count(*) AS BIGINT) AS n_rows
FROM flat_orders GROUP BY sales_rep_id HAVING count(DISTINCT office_address) > 1
"""

ORDER_KEY_VIOLATIONS_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS n_rows
FROM flat_orders GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1
"""


def category_sales(spark: SparkSession, base: str) -> DataFrame:
    """Valid orders, units and value per category of the normalized schema (catalogue spelling)."""
    from tillroll.plans.normalize import build_categories
    flat = _flat(spark, base)
    products = resolve_products(flat, build_categories(flat)).select("product_id", "category_name")
    per_product = valid_orders(flat).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("quantity").alias("_q"),
        F.sum(F.col("quantity") * F.col("order_unit_price")).alias("_v"))
    return (per_product.join(products, "product_id", "left").groupBy("category_name")
            .agg(F.sum("_n").cast("bigint").alias("orders"), F.sum("_q").cast("bigint").alias("units"),
                 F.sum("_v").cast("decimal(31,2)").alias("order_value"))
            .orderBy(F.desc("order_value"), "category_name"))

CITY_CUSTOMER_VALUE_SQL = f"""
WITH c AS ({RESOLVED_CUSTOMERS_SQL}),
city AS (SELECT customer_city FROM c WHERE customer_city IS NOT NULL
         GROUP BY customer_city ORDER BY count(*) DESC, customer_city LIMIT 1),
v AS ({NORMALIZED_ORDERS_SQL})
SELECT c.customer_id, c.customer_name, c.customer_email,
       CAST(coalesce(sum(v.quantity * v.order_unit_price), 0) AS DECIMAL(31, 2)) AS total_order_value
FROM c JOIN city USING (customer_city) LEFT JOIN v USING (customer_id)
GROUP BY c.customer_id, c.customer_name, c.customer_email
ORDER BY total_order_value DESC, customer_id
"""

TOP_PRODUCTS_SQL = f"""
SELECT v.product_id, p.product_name, CAST(sum(v.quantity) AS BIGINT) AS total_quantity_sold
FROM ({NORMALIZED_ORDERS_SQL}) v LEFT JOIN ({RESOLVED_PRODUCTS_SQL}) p USING (product_id)
GROUP BY v.product_id, p.product_name
ORDER BY total_quantity_sold DESC, p.product_name NULLS LAST, v.product_id LIMIT 3
"""

LARGE_ORDERS_SQL = f"""
SELECT v.order_id, v.order_date, c.customer_name, p.product_name, v.quantity, v.order_unit_price,
       CAST(v.quantity * v.order_unit_price AS DECIMAL(21, 2)) AS order_total_value
FROM ({NORMALIZED_ORDERS_SQL}) v LEFT JOIN ({RESOLVED_CUSTOMERS_SQL}) c USING (customer_id)
LEFT JOIN ({RESOLVED_PRODUCTS_SQL}) p USING (product_id)
WHERE v.quantity * v.order_unit_price > 10000.00
ORDER BY order_total_value DESC, v.order_id
"""

UPDATE_ANOMALIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM flat_orders),
m AS (SELECT sales_rep_id, arg_min(office_address, {'n': -n, 'v': office_address}) AS majority_value
      FROM (SELECT sales_rep_id, office_address, count(*) AS n FROM d WHERE office_address IS NOT NULL GROUP BY 1, 2)
      GROUP BY sales_rep_id)
SELECT d.order_id, d.sales_rep_id, d.office_address, m.majority_value
FROM d JOIN m USING (sales_rep_id) WHERE d.office_address <> m.majority_value
"""

DELETE_ANOMALIES_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM flat_orders),
gone AS (SELECT product_id, count(*) AS purged_rows FROM d GROUP BY product_id
         HAVING bool_and(order_date < DATE '2024-01-01')),
names AS (SELECT product_id, arg_min(v, {'n': -n, 'v': v}) AS product_name
          FROM (SELECT product_id, nullif(regexp_replace(product_name, '^\s+|\s+$', '', 'g'), '') AS v, count(*) AS n
                FROM d GROUP BY 1, 2) WHERE v IS NOT NULL GROUP BY product_id)
SELECT product_id, names.product_name, CAST(purged_rows AS BIGINT) AS purged_rows
FROM gone LEFT JOIN names USING (product_id)
"""

CUSTOMER_EMAIL_VIOLATIONS_SQL = f"""
SELECT customer_email, CAST(count(*) AS BIGINT) AS n_rows FROM ({RESOLVED_CUSTOMERS_SQL})
WHERE customer_email IS NOT NULL GROUP BY customer_email HAVING count(*) > 1
"""


CATEGORY_SALES_SQL = f"""
SELECT p.category_name, CAST(count(*) AS BIGINT) AS orders, CAST(sum(v.quantity) AS BIGINT) AS units,
       CAST(sum(v.quantity * v.order_unit_price) AS DECIMAL(31, 2)) AS order_value
FROM ({NORMALIZED_ORDERS_SQL}) v LEFT JOIN ({RESOLVED_PRODUCTS_SQL}) p USING (product_id)
GROUP BY p.category_name ORDER BY order_value DESC, p.category_name
"""
