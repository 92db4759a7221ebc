"""Warehouse queries: cleaning and profiling views, dimensions, and sales reports.

Every function takes ``(spark, base)`` where ``base`` is a folder holding the
``retail_txns`` feed and the ``store_geo`` lookup.

Sales reports read the stored star.  They sum up the fact by surrogate key before
attaching dimension attributes, so joins see one row per group rather than one per sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.money import half_up_quotient
from tillroll.operators import constraints as C
from tillroll.operators.tables import period_change, top_k, union_all
from tillroll.plans import warehouse as W
from tillroll.session import work_dir
from tillroll.sources.tables import read_table

REVENUE = W.REVENUE
SMALL = T.ShortType()


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return W.raw_feed(spark, base)


def _geo(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "store_geo")


# ---------------------------------------------------------------- cleaning and profiling views

def clean_dates(spark: SparkSession, base: str) -> DataFrame:
    return W.clean_dates(_raw(spark, base))


def clean_categories(spark: SparkSession, base: str) -> DataFrame:
    return W.clean_categories(_raw(spark, base))


def profile_date_formats(spark: SparkSession, base: str) -> DataFrame:
    return W.profile_date_formats(_raw(spark, base))


def profile_category_values(spark: SparkSession, base: str) -> DataFrame:
    return W.profile_category_values(_raw(spark, base))


def profile_missing_city(spark: SparkSession, base: str) -> DataFrame:
    return W.profile_missing_city(_raw(spark, base))


def impute_store_city(spark: SparkSession, base: str) -> DataFrame:
    return W.store_city_map(_raw(spark, base))


def store_city_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return W.store_city_conflicts(_raw(spark, base))


def quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Write the rejected rows of the feed with their reasons to a quarantine table and read it back."""
    path = work_dir(spark, "quarantine")
    W.quarantined_rows(_raw(spark, base)).write.parquet(path)
    return spark.read.parquet(path)


def feed_null_counts(spark: SparkSession, base: str) -> DataFrame:
    """Null rows per column of the raw feed (every column is required)."""
    return C.null_counts(_raw(spark, base))


def feed_condition_violations(spark: SparkSession, base: str,
                              condition: str = "units_sold > 0 AND unit_price > 0") -> DataFrame:
    """Raw rows for which ``condition`` is false (unknown passes)."""
    return C.predicate_violations(_raw(spark, base), condition).select("transaction_id", "units_sold", "unit_price")


def feed_length_violations(spark: SparkSession, base: str) -> DataFrame:
    """Raw values longer than the star schema's declared column lengths."""
    return C.length_violations(_raw(spark, base), W.MAX_LENGTHS)


# ---------------------------------------------------------------- dimensions and fact

def _accepted(spark: SparkSession, base: str) -> DataFrame:
    return W.accepted_rows(_raw(spark, base))


def dim_date(spark: SparkSession, base: str) -> DataFrame:
    return W.dim_date(_accepted(spark, base))


def dim_store(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base)
    return W.dim_store(W.accepted_rows(raw), raw, _geo(spark, base))


def dim_product(spark: SparkSession, base: str) -> DataFrame:
    return W.dim_product(_accepted(spark, base))


def dim_customer(spark: SparkSession, base: str) -> DataFrame:
    return W.dim_customer(_accepted(spark, base))


def star_fact(spark: SparkSession, base: str) -> DataFrame:
    """Run the full star load and return the written fact table."""
    return W.load_star(spark, base)["fact_sales"]


def wide_sales(spark: SparkSession, base: str) -> DataFrame:
    """Load the star, then join every stored sale to its date, store, product and customer."""
    star = W.load_star(spark, base)
    wide = star["fact_sales"]
    for dim, key in (("dim_date", "date_key"), ("dim_store", "store_key"), ("dim_product", "product_key"), ("dim_customer", "customer_key")):
        wide = wide.join(star[dim], key, "left")
    return wide.select(
        "transaction_id", "full_date", "year", "month_name", "store_name", "city", "state", "region", "product_name", "category",
        "catalogue_price", "customer_id", "units_sold", "unit_price_at_sale", "total_sale_amount", "discount_amount", "net_sale_amount")


def product_price_history(spark: SparkSession, base: str) -> DataFrame:
    """One row per product and period of unchanged price, from the accepted sales.

    A date's price is that of its sale with the greatest transaction_id.
    """
    accepted = W.classify(_raw(spark, base)).where(F.col("reason").isNull())
    daily = accepted.groupBy("product_name", "sale_date").agg(F.max_by("unit_price", "transaction_id").alias("unit_price"))
    by_date = Window.partitionBy("product_name").orderBy("sale_date")
    starts = daily.withColumn("_earlier", F.lag("unit_price").over(by_date)).where(~F.col("unit_price").eqNullSafe(F.col("_earlier")))
    following = F.lead("sale_date").over(by_date)
    return starts.select("product_name", F.col("sale_date").alias("valid_from"), F.date_sub(following, 1).alias("valid_to"),
                         "unit_price", following.isNull().alias("is_current"))


def star_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row count of each star table after the load (keys assigned and staged), stacked."""
    star = W.build_star(_raw(spark, base), _geo(spark, base))
    return union_all(*[star[t].agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("row_count"))
                       for t in ("dim_date", "dim_store", "dim_product", "dim_customer", "fact_sales")])


def facts_in_date_key_range(spark: SparkSession, base: str, lo: int = 20230101, hi: int = 20230331) -> DataFrame:
    """Fact rows with ``lo <= date_key <= hi``; the month partitions outside the range are skipped."""
    fact = W.load_star(spark, base, with_month=True)["fact_sales"]
    months = F.col("sale_month").between(lo // 100, hi // 100)
    return fact.where(months & F.col("date_key").between(lo, hi)).select(
        "transaction_id", "date_key", "store_key", "total_sale_amount")


# ---------------------------------------------------------------- sales reports

def _sales(spark: SparkSession, base: str) -> DataFrame:
    return W.sale_measures(_accepted(spark, base))


def _month_name(month_number: str = "month_number") -> F.Column:
    return F.date_format(F.make_date(F.lit(2000), F.col(month_number), F.lit(1)), "MMMM")


def _totals(sales: DataFrame, *keys: str) -> DataFrame:
    """Revenue, units and number of stored sales per ``keys``."""
    return sales.groupBy(*keys).agg(F.sum("total_sale_amount").alias("_rev"), F.sum("units_sold").alias("_units"), F.count(F.lit(1)).alias("_n"))


def _with_months(totals: DataFrame) -> DataFrame:
    """``totals`` by ``sale_month`` (yyyymm, the fact's partition column) with year and month number."""
    month = F.col("sale_month")
    return totals.withColumns({"year": F.floor(month / 100).cast(SMALL), "month_number": (month % 100).cast(SMALL)})


def monthly_category(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, units and mean transaction value per category and calendar month."""
    star = W.stored_star(spark, base)
    agg = (_with_months(_totals(star["fact_sales"], "sale_month", "product_key")).join(star["dim_product"], "product_key")
           .groupBy("year", "month_number", "category")
           .agg(F.sum("_rev").cast(REVENUE).alias("total_revenue"),
                F.sum("_units").cast("bigint").alias("total_units_sold"), F.sum("_n").alias("_n")))
    return (agg.select("year", _month_name().alias("month_name"), "category", "total_revenue", "total_units_sold",
                       half_up_quotient(F.col("total_revenue"), F.col("_n"), 2, precision=24).alias("avg_transaction_value"),
                       "month_number")
            .orderBy("year", "month_number", F.desc("total_revenue"), "category").drop("month_number"))


def _store_totals(spark: SparkSession, base: str) -> DataFrame:
    star = W.stored_star(spark, base)
    return _totals(star["fact_sales"], "store_key").join(star["dim_store"], "store_key").select(
        "store_name", "city", "region", F.col("_rev").cast(REVENUE).alias("total_revenue"),
        F.col("_n").alias("total_transactions"), F.col("_units").cast("bigint").alias("total_units_sold"))


def top_stores(spark: SparkSession, base: str, k: int = 2) -> DataFrame:
    """The ``k`` stores with the highest revenue (a top-k report; ties cut by store key)."""
    t = _store_totals(spark, base)
    return (t.select("store_name", "city", "region", "total_revenue", "total_transactions",
                     half_up_quotient(F.col("total_revenue"), F.col("total_transactions"), 2, precision=24)
                     .alias("avg_basket_value"), "total_units_sold")
            .transform(lambda d: top_k(d, k, [F.desc("total_revenue"), F.asc("store_name")])))


def top_stores_with_ties(spark: SparkSession, base: str, k: int = 2) -> DataFrame:
    """Stores whose revenue rank (ties share, gaps follow) is within ``k``.

    Ranking runs over one row per store, a small aggregate.
    """
    t = _store_totals(spark, base)
    ranked = top_k(t, k, [F.desc("total_revenue")], ties="rank", rank_col="revenue_rank")
    return (ranked
            .select("store_name", "city", "region", "total_revenue", "total_transactions", "revenue_rank")
            .orderBy("revenue_rank", "store_name"))


def _monthly(spark: SparkSession, base: str) -> DataFrame:
    return _with_months(_totals(W.stored_star(spark, base)["fact_sales"], "sale_month")).select(
        "year", "month_number", F.col("_rev").cast(REVENUE).alias("current_revenue"), F.col("_units").cast("bigint").alias("current_units"))


def _period_change(monthly: DataFrame, within_year: bool) -> DataFrame:
    changed = period_change(monthly, "current_revenue", ["year", "month_number"],
                            partition_by=["year"] if within_year else None, prefix="prev_")
    return (changed.select("year", _month_name().alias("month_name"), "current_revenue", "current_units",
                           F.col("prev_current_revenue").alias("prev_month_revenue"),
                           F.col("change_amount").alias("mom_change_amount"),
                           F.col("change_pct").alias("mom_change_pct"), "month_number")
            .orderBy("year", "month_number").drop("month_number"))


def month_over_month(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue with the change from the previous month that had sales (across years).

    The window runs over one row per month, a small aggregate.
    """
    return _period_change(_monthly(spark, base), within_year=False)


def month_over_month_by_year(spark: SparkSession, base: str) -> DataFrame:
    """As ``month_over_month``, restarting at each year's first month with sales."""
    return _period_change(_monthly(spark, base), within_year=True)


def category_revenue(spark: SparkSession, base: str) -> DataFrame:
    star = W.stored_star(spark, base)
    return (_totals(star["fact_sales"], "product_key").join(star["dim_product"], "product_key").groupBy("category")
            .agg(F.sum("_rev").cast(REVENUE).alias("gross_revenue"), F.sum("_units").cast("bigint").alias("total_units"))
            .orderBy(F.desc("gross_revenue"), "category"))


def monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    m = _monthly(spark, base)
    return (m.select("year", _month_name().alias("month_name"), "month_number",
                     F.col("current_revenue").alias("monthly_revenue"))
            .orderBy("year", "month_number"))


def store_region_revenue(spark: SparkSession, base: str) -> DataFrame:
    t = _store_totals(spark, base)
    return (t.select("region", "store_name", "city", F.col("total_revenue").alias("store_revenue"))
            .orderBy(F.asc_nulls_last("region"), F.desc("store_revenue"), "store_name"))


# SQL statements (DuckDB dialect, tables as views under their names) for some of
# the feed checks and profiles; the tests compare the DataFrame results with them.

FEED_CONDITION_VIOLATIONS_SQL = """
SELECT transaction_id, units_sold, unit_price
FROM retail_txns WHERE NOT coalesce(units_sold > 0 AND unit_price > 0, true)
"""

MISSING_CITY_PROFILE_SQL = """
SELECT store_name, CAST(blank_rows AS BIGINT) AS blank_rows, CAST(total_rows AS BIGINT) AS total_rows,
       ((2 * blank_rows * 10000 + total_rows) // (2 * total_rows)) / 10000.0 AS blank_share
FROM (SELECT store_name,
             count(*) FILTER (WHERE store_city IS NULL OR regexp_matches(store_city, '^\\s*$')) AS blank_rows,
             count(*) AS total_rows
      FROM retail_txns GROUP BY store_name)
"""

STORE_CITY_MAP_SQL = """
SELECT store_name, CAST(count(DISTINCT city) AS BIGINT) AS known_cities,
       CASE WHEN count(DISTINCT city) = 1 THEN min(city) END AS city
FROM (SELECT store_name, nullif(trim(store_city), '') AS city FROM retail_txns)
GROUP BY store_name
"""

STORE_CITY_CONFLICTS_SQL = """
WITH p AS (SELECT store_name, trim(store_city) AS city, count(*) AS n_rows
           FROM retail_txns WHERE store_city IS NOT NULL AND trim(store_city) <> ''
           GROUP BY 1, 2)
SELECT store_name, city, CAST(n_rows AS BIGINT) AS n_rows FROM p
WHERE store_name IN (SELECT store_name FROM p GROUP BY store_name HAVING count(*) > 1)
"""


def weekday_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, units and transactions per day of the week, with the weekend flag of the date dimension."""
    sales = _sales(spark, base)
    per_day = sales.groupBy("sale_date").agg(F.sum("total_sale_amount").alias("_rev"), F.sum("units_sold").alias("_u"),
                                             F.count(F.lit(1)).alias("_n"))
    d = F.col("sale_date")
    return (per_day.groupBy(F.dayofweek(d).alias("_dow"), F.date_format(d, "EEEE").alias("day_name"),
                            F.dayofweek(d).isin(1, 7).alias("is_weekend"))
            .agg(F.sum("_rev").cast(REVENUE).alias("total_revenue"), F.sum("_u").cast("bigint").alias("total_units"),
                 F.sum("_n").cast("bigint").alias("total_transactions"))
            .orderBy("_dow").drop("_dow"))

# Parsed dates, distinct rows and quarantine reasons of the raw feed, as SQL.
CLASSIFIED_FEED_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM retail_txns),
c AS (SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies,
             regexp_replace(date, '^\s+|\s+$', '', 'g') AS td FROM d),
p AS (SELECT *, CAST(COALESCE(
        CASE WHEN regexp_matches(td, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(td, '%Y-%m-%d') END,
        CASE WHEN regexp_matches(td, '^\d{1,2}-\d{1,2}-\d{4}$') THEN try_strptime(td, '%d-%m-%Y') END,
        CASE WHEN regexp_matches(td, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(td, '%d/%m/%Y') END) AS DATE)
        AS sale_date FROM c)
SELECT *, CASE
    WHEN copies > 1 THEN 'duplicate_id'
    WHEN sale_date IS NULL THEN 'bad_date'
    WHEN units_sold IS NULL OR units_sold < 1 THEN 'bad_units'
    WHEN unit_price IS NULL OR unit_price <= 0 THEN 'bad_price'
    WHEN category IS NULL OR regexp_matches(category, '^\s*$') THEN 'bad_category'
    WHEN customer_id IS NULL OR regexp_matches(customer_id, '^\s*$') THEN 'missing_customer'
  END AS reason
FROM p
"""

QUARANTINE_SQL = f"""
SELECT transaction_id, reason, date, units_sold, unit_price, category, customer_id
FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NOT NULL
"""

_ACCEPTED_SQL = f"SELECT * FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NULL"

_PRODUCT_CATEGORY_SQL = f"""
SELECT product_name, CASE WHEN titled = 'Grocery' THEN 'Groceries' ELSE titled END AS product_category
FROM (SELECT product_name,
             array_to_string(list_transform(string_split(regexp_replace(raw, '^\\s+|\\s+$', '', 'g'), ' '),
                                            lambda w: upper(w[1]) || lower(w[2:])), ' ') AS titled
      FROM (SELECT product_name, arg_max(category, {{'d': sale_date, 't': transaction_id}}) AS raw
            FROM ({_ACCEPTED_SQL}) GROUP BY product_name))
"""

MONTHLY_CATEGORY_SQL = f"""
SELECT CAST(year(sale_date) AS SMALLINT) AS year, monthname(sale_date) AS month_name, product_category AS category,
       CAST(sum(units_sold * unit_price) AS DECIMAL(24, 2)) AS total_revenue,
       CAST(sum(units_sold) AS BIGINT) AS total_units_sold,
       CAST(((2 * CAST(sum(units_sold * unit_price) * 100 AS HUGEINT) + count(*)) // (2 * count(*))) AS DECIMAL(24, 0))
         / 100 AS avg_transaction_value
FROM ({_ACCEPTED_SQL}) a JOIN ({_PRODUCT_CATEGORY_SQL}) USING (product_name)
GROUP BY year(sale_date), month(sale_date), monthname(sale_date), product_category
ORDER BY year(sale_date), month(sale_date), total_revenue DESC, category
"""

CATEGORY_REVENUE_SQL = f"""
SELECT product_category AS category, CAST(sum(units_sold * unit_price) AS DECIMAL(24, 2)) AS gross_revenue,
       CAST(sum(units_sold) AS BIGINT) AS total_units
FROM ({_ACCEPTED_SQL}) a JOIN ({_PRODUCT_CATEGORY_SQL}) USING (product_name)
GROUP BY product_category ORDER BY gross_revenue DESC, category
"""

_MONTHLY_SQL = f"""
SELECT year(sale_date) AS y, month(sale_date) AS m, monthname(sale_date) AS month_name,
       CAST(sum(units_sold * unit_price) AS DECIMAL(24, 2)) AS current_revenue,
       CAST(sum(units_sold) AS BIGINT) AS current_units
FROM ({_ACCEPTED_SQL}) GROUP BY 1, 2, 3
"""

MONTHLY_REVENUE_SQL = f"""
SELECT CAST(y AS SMALLINT) AS year, month_name, CAST(m AS SMALLINT) AS month_number, current_revenue AS monthly_revenue
FROM ({_MONTHLY_SQL}) ORDER BY y, m
"""


def _month_over_month_sql(partition: str) -> str:
    return f"""
SELECT CAST(y AS SMALLINT) AS year, month_name, current_revenue, current_units, prev_month_revenue,
       CAST(current_revenue - prev_month_revenue AS DECIMAL(25, 2)) AS mom_change_amount,
       CASE WHEN prev_month_revenue <> 0 THEN
         CAST(sign(current_revenue - prev_month_revenue) * sign(prev_month_revenue)
              * ((2 * abs(CAST((current_revenue - prev_month_revenue) * 100 AS HUGEINT)) * 10000
                  + abs(CAST(prev_month_revenue * 100 AS HUGEINT)))
                 // (2 * abs(CAST(prev_month_revenue * 100 AS HUGEINT)))) AS DECIMAL(38, 0)) / 100 END AS mom_change_pct
FROM (SELECT *, lag(current_revenue) OVER ({partition} ORDER BY y, m) AS prev_month_revenue FROM ({_MONTHLY_SQL}))
ORDER BY y, m
"""


MONTH_OVER_MONTH_SQL = _month_over_month_sql("")
MONTH_OVER_MONTH_BY_YEAR_SQL = _month_over_month_sql("PARTITION BY y")

CUSTOMER_DIMENSION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key, customer_id
FROM (SELECT DISTINCT customer_id FROM ({_ACCEPTED_SQL}))
"""

_PARSED_VALUES_SQL = r"""
SELECT date,
  CAST(CASE WHEN regexp_matches(td, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_strptime(td, '%Y-%m-%d') END AS DATE) AS d1,
  CAST(CASE WHEN regexp_matches(td, '^\d{1,2}-\d{1,2}-\d{4}$') THEN try_strptime(td, '%d-%m-%Y') END AS DATE) AS d2,
  CAST(CASE WHEN regexp_matches(td, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(td, '%d/%m/%Y') END AS DATE) AS d3
FROM (SELECT date, regexp_replace(date, '^\s+|\s+$', '', 'g') AS td FROM retail_txns)
"""

_FORMAT_LABEL = ("CASE WHEN d1 IS NOT NULL THEN 'YYYY-MM-DD' WHEN d2 IS NOT NULL THEN 'DD-MM-YYYY' "
                 "WHEN d3 IS NOT NULL THEN 'DD/MM/YYYY' END")

CLEAN_DATES_SQL = f"""
SELECT DISTINCT date AS raw_date, coalesce(d1, d2, d3) AS parsed_date, {_FORMAT_LABEL} AS format
FROM ({_PARSED_VALUES_SQL})
"""

PROFILE_DATE_FORMATS_SQL = f"""
WITH labelled AS (SELECT coalesce({_FORMAT_LABEL}, 'unparsed') AS format FROM ({_PARSED_VALUES_SQL})),
labels AS (SELECT * FROM (VALUES ('YYYY-MM-DD'), ('DD-MM-YYYY'), ('DD/MM/YYYY'), ('unparsed')) t(format)),
total AS (SELECT count(*) AS n FROM retail_txns)
SELECT l.format, CAST(count(x.format) AS BIGINT) AS n_rows,
       ((2 * count(x.format) * 10000 + any_value(total.n)) // (2 * any_value(total.n))) / 10000.0 AS share
FROM labels l CROSS JOIN total LEFT JOIN labelled x ON x.format = l.format
GROUP BY l.format
"""

_STORE_ATTRIBUTES_SQL = rf"""
WITH imp AS (SELECT store_name, CASE WHEN count(DISTINCT c) = 1 THEN min(c) END AS imputed
             FROM (SELECT store_name, nullif(regexp_replace(store_city, '^\s+|\s+$', '', 'g'), '') AS c
                   FROM retail_txns) GROUP BY store_name),
acc AS ({_ACCEPTED_SQL}),
cities AS (SELECT a.store_name,
                  coalesce(nullif(regexp_replace(a.store_city, '^\s+|\s+$', '', 'g'), ''), imp.imputed) AS city
           FROM acc a LEFT JOIN imp USING (store_name)),
best AS (SELECT store_name, arg_min(city, {{'n': -n, 'c': city}}) AS city
         FROM (SELECT store_name, city, count(*) AS n FROM cities WHERE city IS NOT NULL GROUP BY 1, 2)
         GROUP BY store_name)
SELECT s.store_name, b.city, g.state, g.region
FROM (SELECT DISTINCT store_name FROM acc) s LEFT JOIN best b USING (store_name) LEFT JOIN store_geo g ON g.city = b.city
"""

_STORE_TOTALS_SQL = f"""
SELECT t.store_name, s.city, s.region, CAST(t.rev AS DECIMAL(24, 2)) AS total_revenue,
       CAST(t.n AS BIGINT) AS total_transactions, CAST(t.u AS BIGINT) AS total_units_sold,
       CAST(((2 * CAST(t.rev * 100 AS HUGEINT) + t.n) // (2 * t.n)) AS DECIMAL(24, 0)) / 100 AS avg_basket_value
FROM (SELECT store_name, sum(units_sold * unit_price) AS rev, count(*) AS n, sum(units_sold) AS u
      FROM ({_ACCEPTED_SQL}) GROUP BY store_name) t
JOIN ({_STORE_ATTRIBUTES_SQL}) s USING (store_name)
"""

TOP_STORES_SQL = f"""
SELECT store_name, city, region, total_revenue, total_transactions,
       CAST(avg_basket_value AS DECIMAL(24, 2)) AS avg_basket_value, total_units_sold
FROM ({_STORE_TOTALS_SQL}) ORDER BY total_revenue DESC, store_name LIMIT 2
"""

TOP_STORES_WITH_TIES_SQL = f"""
SELECT * FROM (SELECT store_name, city, region, total_revenue, total_transactions,
                      CAST(rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank
               FROM ({_STORE_TOTALS_SQL}))
WHERE revenue_rank <= 2 ORDER BY revenue_rank, store_name
"""

STORE_REGION_REVENUE_SQL = f"""
SELECT region, store_name, city, total_revenue AS store_revenue
FROM ({_STORE_TOTALS_SQL}) ORDER BY region NULLS LAST, store_revenue DESC, store_name
"""

_CANONICAL_CATEGORY_SQL = r"""CASE WHEN category IS NULL OR regexp_matches(category, '^\s*$') THEN NULL
  WHEN titled = 'Grocery' THEN 'Groceries' ELSE titled END"""

_TITLED_SQL = r"""array_to_string(list_transform(string_split(regexp_replace(category, '^\s+|\s+$', '', 'g'), ' '),
                                  lambda w: upper(w[1]) || lower(w[2:])), ' ')"""

CLEAN_CATEGORIES_SQL = f"""
SELECT category AS raw_value, {_CANONICAL_CATEGORY_SQL} AS category
FROM (SELECT category, {_TITLED_SQL} AS titled FROM (SELECT DISTINCT category FROM retail_txns))
"""

PROFILE_CATEGORY_VALUES_SQL = f"""
SELECT category AS raw_value, CAST(n AS BIGINT) AS n_rows, {_CANONICAL_CATEGORY_SQL} AS canonical
FROM (SELECT category, {_TITLED_SQL} AS titled, count(*) AS n FROM retail_txns GROUP BY category)
"""

FEED_LENGTH_VIOLATIONS_SQL = """
SELECT * FROM (VALUES
  ('transaction_id', 20, (SELECT count(*) FROM retail_txns WHERE length(transaction_id) > 20)),
  ('customer_id', 20, (SELECT count(*) FROM retail_txns WHERE length(customer_id) > 20)),
  ('store_name', 100, (SELECT count(*) FROM retail_txns WHERE length(store_name) > 100)),
  ('store_city', 100, (SELECT count(*) FROM retail_txns WHERE length(store_city) > 100)),
  ('product_name', 150, (SELECT count(*) FROM retail_txns WHERE length(product_name) > 150)),
  ('category', 50, (SELECT count(*) FROM retail_txns WHERE length(category) > 50))
) t(column_name, max_length, violating_rows)
"""

DATE_DIMENSION_SQL = f"""
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
       CAST(day(d) AS SMALLINT) AS day_of_month, CAST(month(d) AS SMALLINT) AS month_number,
       monthname(d) AS month_name, CAST(year(d) AS SMALLINT) AS year, CAST(weekofyear(d) AS SMALLINT) AS week_of_year,
       CAST(quarter(d) AS SMALLINT) AS quarter, dayname(d) AS day_name, dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT DISTINCT sale_date AS d FROM ({_ACCEPTED_SQL}))
"""

PRODUCT_DIMENSION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY product_name) AS BIGINT) AS product_key,
       printf('PRD%03d', row_number() OVER (ORDER BY product_name)) AS product_id,
       product_name, category, catalogue_price
FROM (SELECT product_name, {_CANONICAL_CATEGORY_SQL} AS category, catalogue_price
      FROM (SELECT product_name, l.category AS category, l.price AS catalogue_price,
                   {_TITLED_SQL.replace("category", "l.category")} AS titled
            FROM (SELECT product_name, arg_max({{'category': category, 'price': unit_price}},
                                               {{'d': sale_date, 't': transaction_id}}) AS l
                  FROM ({_ACCEPTED_SQL}) GROUP BY product_name)))
"""

STORE_DIMENSION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY store_name) AS BIGINT) AS store_key,
       printf('STR%03d', row_number() OVER (ORDER BY store_name)) AS store_id,
       store_name, city, state, region
FROM ({_STORE_ATTRIBUTES_SQL})
"""

_STAR_FACT_SQL = f"""
WITH a AS ({_ACCEPTED_SQL}),
st AS (SELECT store_name, row_number() OVER (ORDER BY store_name) AS store_key FROM (SELECT DISTINCT store_name FROM a)),
pr AS (SELECT product_name, row_number() OVER (ORDER BY product_name) AS product_key
       FROM (SELECT DISTINCT product_name FROM a)),
cu AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_key
       FROM (SELECT DISTINCT customer_id FROM a)),
f AS (SELECT transaction_id, CAST(year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date) AS INTEGER) AS date_key,
             store_name, product_name, customer_id, units_sold, unit_price AS unit_price_at_sale,
             CAST(units_sold * unit_price AS DECIMAL(14, 2)) AS total_sale_amount,
             CAST(0 AS DECIMAL(14, 2)) AS discount_amount,
             CAST(units_sold * unit_price AS DECIMAL(14, 2)) AS net_sale_amount
      FROM a)
SELECT CAST(row_number() OVER (ORDER BY f.date_key, f.transaction_id) AS BIGINT) AS sale_id, f.transaction_id, f.date_key,
       CAST(st.store_key AS BIGINT) AS store_key, CAST(pr.product_key AS BIGINT) AS product_key,
       CAST(cu.customer_key AS BIGINT) AS customer_key, f.units_sold, f.unit_price_at_sale, f.total_sale_amount,
       f.discount_amount, f.net_sale_amount
FROM f JOIN st USING (store_name) JOIN pr USING (product_name) JOIN cu USING (customer_id)
"""

STAR_FACT_SQL = _STAR_FACT_SQL

FACTS_IN_DATE_KEY_RANGE_SQL = f"""
SELECT transaction_id, date_key, store_key, total_sale_amount FROM ({_STAR_FACT_SQL})
WHERE date_key BETWEEN 20230101 AND 20230331
"""

STAR_ROW_COUNTS_SQL = f"""
WITH a AS ({_ACCEPTED_SQL})
SELECT * FROM (VALUES
  ('dim_date', (SELECT count(DISTINCT sale_date) FROM a)),
  ('dim_store', (SELECT count(DISTINCT store_name) FROM a)),
  ('dim_product', (SELECT count(DISTINCT product_name) FROM a)),
  ('dim_customer', (SELECT count(DISTINCT customer_id) FROM a)),
  ('fact_sales', (SELECT count(*) FROM a))) t(table_name, row_count)
"""

DAILY_FACTS_SQL = f"""
SELECT transaction_id, CAST(year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date) AS INTEGER) AS date_key,
       store_name, product_name, customer_id, units_sold, unit_price AS unit_price_at_sale,
       CAST(units_sold * unit_price AS DECIMAL(14, 2)) AS total_sale_amount, CAST(0 AS DECIMAL(14, 2)) AS discount_amount,
       CAST(units_sold * unit_price AS DECIMAL(14, 2)) AS net_sale_amount
FROM ({_ACCEPTED_SQL})
"""

FEED_NULL_COUNTS_SQL = """
SELECT * FROM (VALUES
  ('transaction_id', (SELECT count(*) FILTER (WHERE transaction_id IS NULL) FROM retail_txns)),
  ('date', (SELECT count(*) FILTER (WHERE date IS NULL) FROM retail_txns)),
  ('store_name', (SELECT count(*) FILTER (WHERE store_name IS NULL) FROM retail_txns)),
  ('store_city', (SELECT count(*) FILTER (WHERE store_city IS NULL) FROM retail_txns)),
  ('product_name', (SELECT count(*) FILTER (WHERE product_name IS NULL) FROM retail_txns)),
  ('category', (SELECT count(*) FILTER (WHERE category IS NULL) FROM retail_txns)),
  ('units_sold', (SELECT count(*) FILTER (WHERE units_sold IS NULL) FROM retail_txns)),
  ('unit_price', (SELECT count(*) FILTER (WHERE unit_price IS NULL) FROM retail_txns)),
  ('customer_id', (SELECT count(*) FILTER (WHERE customer_id IS NULL) FROM retail_txns))
) t(column_name, null_rows)
"""

WEEKDAY_REVENUE_SQL = f"""
SELECT dayname(sale_date) AS day_name, dayofweek(sale_date) IN (0, 6) AS is_weekend,
       CAST(sum(units_sold * unit_price) AS DECIMAL(24, 2)) AS total_revenue,
       CAST(sum(units_sold) AS BIGINT) AS total_units, CAST(count(*) AS BIGINT) AS total_transactions
FROM ({_ACCEPTED_SQL}) GROUP BY dayofweek(sale_date), dayname(sale_date) ORDER BY dayofweek(sale_date)
"""

STORE_UPSERT_SQL = f"""
WITH a AS ({_ACCEPTED_SQL}),
existing AS (SELECT store_name, row_number() OVER (ORDER BY store_name) AS store_key
             FROM (SELECT DISTINCT store_name FROM a WHERE year(sale_date) = 2023)),
staged AS ({_STORE_ATTRIBUTES_SQL}),
added AS (SELECT store_name,
                 (SELECT coalesce(max(store_key), 0) FROM existing) + row_number() OVER (ORDER BY store_name) AS store_key
          FROM staged WHERE store_name NOT IN (SELECT store_name FROM existing)),
keys AS (SELECT * FROM existing UNION ALL SELECT * FROM added)
SELECT CAST(k.store_key AS BIGINT) AS store_key, printf('STR%03d', k.store_key) AS store_id, k.store_name,
       s.city, s.state, s.region
FROM keys k JOIN staged s USING (store_name)
"""
