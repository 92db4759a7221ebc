"""Third normal form from the flat order export.

The export repeats customer, product and sales rep attributes on every order
line, with inconsistent spellings.  This module resolves one canonical row per
entity by majority vote, keeps valid orders (one consistent row each, positive
quantity and price) and writes five tables -- categories, products, customers,
sales_reps and orders -- after checking their keys.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.text import blank_to_null
from tillroll.operators import constraints as C
from tillroll.operators.majority import majority_columns, majority_value
from tillroll.session import run_concurrently, work_dir
from tillroll.sources.tables import read_table

ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "sales_rep_id", "quantity", "order_unit_price", "order_date"]


def distinct_rows(flat: DataFrame) -> DataFrame:
    """The export with rows repeated whole counted once.

    Rows are hash-partitioned on order_id first; that partitioning also satisfies
    the whole-row de-duplication and the later per-order grouping, so the export
    is shuffled once.
    """
    if "order_id" in flat.columns:
        flat = flat.repartition("order_id")
    return flat.dropDuplicates()


def _rows(flat: DataFrame, distinct: bool) -> DataFrame:
    return flat if distinct else distinct_rows(flat)


def classify_orders(flat: DataFrame, distinct: bool = False) -> DataFrame:
    """Every distinct order_id with its row and a rejection ``reason`` (null when valid).

    An order whose distinct rows still differ is rejected as 'conflicting_rows';
    otherwise a quantity or unit price not above zero rejects it.  ``distinct``
    says the input is already de-duplicated.
    """
    rows = _rows(flat, distinct)
    per_order = rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("_versions"), F.any_value(F.struct("*")).alias("r"))
    reason = (
        F.when(F.col("_versions") > 1, F.lit("conflicting_rows"))
        .when(~F.coalesce(F.col("r.quantity") > 0, F.lit(False)), F.lit("non_positive_quantity"))
        .when(~F.coalesce(F.col("r.unit_price") > 0, F.lit(False)), F.lit("non_positive_price"))
    )
    return per_order.select(F.col("r.*"), F.col("_versions").alias("versions"), reason.alias("reason"))


def valid_orders(flat: DataFrame) -> DataFrame:
    """The orders relation: one row per valid order, ids exactly as stored."""
    classified = classify_orders(flat)
    return classified.where(F.col("reason").isNull()).select(
        "order_id", "customer_id", "product_id", "sales_rep_id", "quantity",
        F.col("unit_price").alias("order_unit_price"), "order_date",
    )


def build_categories(flat: DataFrame, distinct: bool = False) -> DataFrame:
    """One row per category (case and surrounding white space ignored) with its majority spelling.

    ``category_id`` is 1..n in spelling order.
    """
    rows = _rows(flat, distinct).select(blank_to_null(F.col("category")).alias("spelling"))
    rows = rows.where(F.col("spelling").isNotNull()).withColumn("_ckey", F.lower("spelling"))
    best = majority_value(rows, ["_ckey"], "spelling", "category_name")
    # Categories are a small dimension (one row per distinct spelling family), so a
    # global numbering window over them is cheap.
    return best.select(F.row_number().over(Window.orderBy("category_name")).cast("bigint").alias("category_id"),
                       "category_name")


def resolve_customers(flat: DataFrame, distinct: bool = False) -> DataFrame:
    """One canonical row per customer_id: majority trimmed name, email and city."""
    rows = _rows(flat, distinct)
    return majority_columns(rows, "customer_id", {
        "customer_name": blank_to_null(F.col("customer_name")),
        "customer_email": blank_to_null(F.col("customer_email")),
        "customer_city": blank_to_null(F.col("customer_city")),
    })


def resolve_sales_reps(flat: DataFrame, distinct: bool = False) -> DataFrame:
    """One canonical row per sales_rep_id: majority trimmed name, email and office address."""
    rows = _rows(flat, distinct)
    return majority_columns(rows, "sales_rep_id", {
        "sales_rep_name": blank_to_null(F.col("sales_rep_name")),
        "sales_rep_email": blank_to_null(F.col("sales_rep_email")),
        "office_address": blank_to_null(F.col("office_address")),
    })


def resolve_products(flat: DataFrame, categories: DataFrame | None = None, distinct: bool = False) -> DataFrame:
    """One canonical row per product_id: majority name, category (in its table spelling) and price.

    Price ties go to the larger price; category ties to the smaller lower-cased value.
    """
    rows = _rows(flat, distinct)
    categories = build_categories(rows, distinct=True) if categories is None else categories
    names = majority_value(rows, ["product_id"], blank_to_null(F.col("product_name")), "product_name")
    cat_keys = majority_value(rows, ["product_id"], F.lower(blank_to_null(F.col("category"))), "_ckey")
    prices = majority_value(rows, ["product_id"], F.col("unit_price"), "unit_price", ties="largest")
    spelled = cat_keys.join(categories.select(F.lower("category_name").alias("_ckey"), "category_name"), "_ckey", "left")
    ids = rows.select("product_id").distinct()
    return (ids.join(names, "product_id", "left")
            .join(spelled.drop("_ckey"), "product_id", "left")
            .join(prices, "product_id", "left")
            .select("product_id", "product_name", "category_name", "unit_price"))


def normalize(flat: DataFrame, distinct: bool = False) -> dict[str, DataFrame]:
    """The five relations of the normalized schema (lazy), plus rejected orders."""
    rows = _rows(flat, distinct)
    categories = build_categories(rows, distinct=True)
    products = resolve_products(rows, categories, distinct=True)
    products = products.join(categories, "category_name", "left").select(
        "product_id", "product_name", "category_id", "unit_price")
    classified = classify_orders(rows, distinct=True)
    reasons = classified.where(F.col("reason").isNotNull()).select(F.col("order_id").alias("_rejected"), "versions", "reason")
    return {
        "categories": categories,
        "products": products,
        "customers": resolve_customers(rows, distinct=True),
        "sales_reps": resolve_sales_reps(rows, distinct=True),
        "orders": classified.where(F.col("reason").isNull()).select(
            "order_id", "customer_id", "product_id", "sales_rep_id", "quantity",
            F.col("unit_price").alias("order_unit_price"), "order_date"),
        # Every distinct row of a rejected order, so that none of its versions is lost.
        "rejected_orders": rows.join(reasons, F.col("order_id").eqNullSafe(F.col("_rejected"))).drop("_rejected"),
    }


# Key constraints of the normalized schema: primary key, alternate keys, and
# references (child column, parent table, parent column).
PRIMARY_KEYS = {"categories": ["category_id"], "products": ["product_id"], "customers": ["customer_id"],
                "sales_reps": ["sales_rep_id"], "orders": ["order_id"]}
UNIQUE_KEYS = {"categories": ["category_name"]}
FOREIGN_KEYS = [("products", "category_id", "categories", "category_id"),
                ("orders", "customer_id", "customers", "customer_id"),
                ("orders", "product_id", "products", "product_id"),
                ("orders", "sales_rep_id", "sales_reps", "sales_rep_id")]


def check_schema(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Count violations of every key constraint; all zero means the tables may be written."""
    checks = {}
    for t, cols in PRIMARY_KEYS.items():
        checks[f"pk:{t}"] = C.primary_key_violations(tables[t], cols)
    for t, cols in UNIQUE_KEYS.items():
        checks[f"uq:{t}"] = C.unique_violations(tables[t], cols)
    for child, ck, parent, pk in FOREIGN_KEYS:
        checks[f"fk:{child}.{ck}"] = C.foreign_key_violations(tables[child], ck, tables[parent], pk)
    return C.count_violations(checks)


def normalize_job(spark: SparkSession, input_path: str, output_path: str) -> dict[str, int]:
    """Batch entry point: read the flat export, check keys and write the five tables.

    Tables are staged to reliable storage, checked, and only then written under
    ``output_path`` (each table is overwritten, so a rerun replaces the previous
    output completely).  Rejected orders go to ``rejected_orders`` with a reason.
    Returns the violation counts; raises if any key constraint is broken.
    """
    from tillroll.sources.tables import FLAT_ORDERS
    flat = spark.read.schema(FLAT_ORDERS).parquet(input_path)
    # The distinct export feeds all five tables: stage it once.
    rows = distinct_rows(flat).checkpoint(eager=True)
    tables = normalize(rows, distinct=True)
    staged = run_concurrently({name: (lambda df=df: df.checkpoint(eager=True)) for name, df in tables.items()})
    found = check_schema(staged)
    broken = {k: v for k, v in found.items() if v}
    if broken:
        raise ValueError(f"normalized tables break key constraints: {broken}")
    run_concurrently({name: (lambda df=df, name=name: df.write.mode("overwrite").parquet(os.path.join(output_path, name)))
                      for name, df in staged.items()})
    return found


def normalized_orders(spark: SparkSession, base: str) -> DataFrame:
    """Run the normalization job on ``base``'s flat_orders and return the written orders table."""
    out = work_dir(spark, "normalized")
    normalize_job(spark, os.path.join(base, "flat_orders.parquet"), out)
    return spark.read.parquet(os.path.join(out, "orders"))


def categories_table(spark: SparkSession, base: str) -> DataFrame:
    return build_categories(read_table(spark, base, "flat_orders"))


def customers_table(spark: SparkSession, base: str) -> DataFrame:
    return resolve_customers(read_table(spark, base, "flat_orders"))


def products_table(spark: SparkSession, base: str) -> DataFrame:
    return resolve_products(read_table(spark, base, "flat_orders"))


def sales_reps_table(spark: SparkSession, base: str) -> DataFrame:
    return resolve_sales_reps(read_table(spark, base, "flat_orders"))


# SQL statements (DuckDB dialect, tables as views under their names) stating what
# the resolved entity tables hold; the tests compare the DataFrame results with them.

def _majority_sql(key: str, attr: str) -> str:
    """Most frequent trimmed non-blank ``attr`` per ``key`` over distinct rows, ties to the smallest."""
    return rf"""
SELECT {key}, arg_min(v, {{'n': -n, 'v': v}}) AS {attr}
FROM (SELECT {key}, v, count(*) AS n
      FROM (SELECT {key}, nullif(regexp_replace({attr}, '^\s+|\s+$', '', 'g'), '') AS v
            FROM (SELECT DISTINCT * FROM flat_orders))
      WHERE v IS NOT NULL GROUP BY 1, 2)
GROUP BY {key}
"""


def _entity_sql(key: str, attrs: list[str]) -> str:
    joins = " ".join(f"LEFT JOIN ({_majority_sql(key, a)}) m{i} USING ({key})" for i, a in enumerate(attrs))
    cols = ", ".join(f"m{i}.{a}" for i, a in enumerate(attrs))
    return f"SELECT k.{key}, {cols} FROM (SELECT DISTINCT {key} FROM flat_orders) k {joins}"


RESOLVED_CUSTOMERS_SQL = _entity_sql("customer_id", ["customer_name", "customer_email", "customer_city"])
RESOLVED_SALES_REPS_SQL = _entity_sql("sales_rep_id", ["sales_rep_name", "sales_rep_email", "office_address"])

RESOLVED_PRODUCTS_SQL = rf"""
WITH d AS (SELECT DISTINCT * FROM flat_orders),
cat AS (SELECT lower(v) AS ck, arg_min(v, {{'n': -n, 'v': v}}) AS category_name
        FROM (SELECT v, count(*) AS n
              FROM (SELECT nullif(regexp_replace(category, '^\s+|\s+$', '', 'g'), '') AS v FROM d)
              WHERE v IS NOT NULL GROUP BY v)
        GROUP BY lower(v)),
pc AS (SELECT product_id, arg_min(ck, {{'n': -n, 'k': ck}}) AS ck
       FROM (SELECT product_id, lower(nullif(regexp_replace(category, '^\s+|\s+$', '', 'g'), '')) AS ck, count(*) AS n
             FROM d GROUP BY 1, 2) WHERE ck IS NOT NULL GROUP BY product_id),
pp AS (SELECT product_id, arg_max(unit_price, {{'n': n, 'p': unit_price}}) AS unit_price
       FROM (SELECT product_id, unit_price, count(*) AS n FROM d WHERE unit_price IS NOT NULL GROUP BY 1, 2)
       GROUP BY product_id)
SELECT k.product_id, m.product_name, cat.category_name, pp.unit_price
FROM (SELECT DISTINCT product_id FROM flat_orders) k
LEFT JOIN ({_majority_sql("product_id", "product_name")}) m USING (product_id)
LEFT JOIN pc USING (product_id) LEFT JOIN cat ON cat.ck = pc.ck
LEFT JOIN pp USING (product_id)
"""

CATEGORY_NAMES_SQL = r"""
SELECT arg_min(v, {'n': -n, 'v': v}) AS category_name
FROM (SELECT v, count(*) AS n
      FROM (SELECT nullif(regexp_replace(category, '^\s+|\s+$', '', 'g'), '') AS v FROM (SELECT DISTINCT * FROM flat_orders))
      WHERE v IS NOT NULL GROUP BY v)
GROUP BY lower(v)
"""

NORMALIZED_ORDERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM flat_orders)
SELECT order_id, any_value(customer_id) AS customer_id, any_value(product_id) AS product_id,
       any_value(sales_rep_id) AS sales_rep_id, any_value(quantity) AS quantity,
       any_value(unit_price) AS order_unit_price, any_value(order_date) AS order_date
FROM d GROUP BY order_id
HAVING count(*) = 1 AND bool_and(quantity > 0) AND bool_and(unit_price > 0)
"""
