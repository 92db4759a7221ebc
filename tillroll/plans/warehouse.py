"""Star schema warehouse over the raw point-of-sale feed.

Pipeline: profile the raw text, clean it (multi-format dates, canonical
categories, imputed store cities), quarantine rows that break a rule, build four
dimensions with dense surrogate keys and load a sales fact partitioned by month.
Reports read the stored star (``stored_star``), so the feed is cleaned once for all of them.
"""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import DATE_FORMATS, date_format_label, date_key, parse_date_multi
from tillroll.functions.text import blank_to_null, canonical_category, is_blank
from tillroll.operators import constraints as C
from tillroll.operators.keys import assign_keys
from tillroll.operators.profiling import label_shares, missing_by, value_counts
from tillroll.operators.tables import apply_defaults
from tillroll.session import run_concurrently, work_dir
from tillroll.sources.tables import RETAIL_TXNS, read_table

REVENUE = T.DecimalType(24, 2)
AMOUNT = T.DecimalType(14, 2)

def row_rules() -> list[tuple[str, Column]]:
    """Quarantine rules in the order they apply: (reason, condition that breaks it).

    'duplicate_id' is decided before these, from the distinct rows.
    """
    return [
        ("bad_date", F.col("sale_date").isNull()),
        ("bad_units", F.col("units_sold").isNull() | (F.col("units_sold") < 1)),
        ("bad_price", F.col("unit_price").isNull() | (F.col("unit_price") <= 0)),
        ("bad_category", is_blank(F.col("category"))),
        ("missing_customer", is_blank(F.col("customer_id"))),
    ]

# Declared maximum character lengths of the star schema's text columns.
MAX_LENGTHS = {"transaction_id": 20, "customer_id": 20, "store_name": 100, "store_city": 100,
               "product_name": 150, "category": 50}


def raw_feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "retail_txns")


# ---------------------------------------------------------------- cleaning

def clean_dates(raw: DataFrame) -> DataFrame:
    """One row per distinct raw date text: ``raw_date``, ``parsed_date`` and matched ``format``."""
    values = raw.select(F.col("date").alias("raw_date")).distinct()
    return values.select("raw_date", parse_date_multi(F.col("raw_date")).alias("parsed_date"),
                         date_format_label(F.col("raw_date")).alias("format"))


def clean_categories(raw: DataFrame) -> DataFrame:
    """One row per distinct raw category spelling with its canonical ``category``."""
    values = raw.select(F.col("category").alias("raw_value")).distinct()
    return values.select("raw_value", canonical_category(F.col("raw_value")).alias("category"))


def store_city_map(raw: DataFrame) -> DataFrame:
    """Per store: ``known_cities`` (distinct non-blank trimmed cities) and ``city`` when exactly one.

    Distinct (store, city) pairs are found first with a hash aggregation; the
    per-store count and pick then run over those few pairs.
    """
    pairs = raw.select("store_name", blank_to_null(F.col("store_city")).alias("_c")).distinct()
    return (pairs.groupBy("store_name")
            .agg(F.count("_c").alias("known_cities"), F.min("_c").alias("_any"))
            .select("store_name", F.col("known_cities").cast("bigint"),
                    F.when(F.col("known_cities") == 1, F.col("_any")).alias("city")))


def store_city_conflicts(raw: DataFrame) -> DataFrame:
    """Every (store, city) pair of stores seen with more than one non-blank city, with ``n_rows``."""
    pairs = (raw.select("store_name", blank_to_null(F.col("store_city")).alias("city"))
             .where(F.col("city").isNotNull())
             .groupBy("store_name", "city").agg(F.count(F.lit(1)).alias("n_rows")))
    stores = pairs.groupBy("store_name").agg(F.count(F.lit(1)).alias("_cities")).where(F.col("_cities") > 1)
    return pairs.join(stores.select("store_name"), "store_name").select("store_name", "city", F.col("n_rows").cast("bigint"))


# ---------------------------------------------------------------- profiling

def profile_date_formats(raw: DataFrame) -> DataFrame:
    labels = [label for label, _, _ in DATE_FORMATS] + ["unparsed"]
    return label_shares(raw, date_format_label(F.col("date")), labels, name="format")


def profile_category_values(raw: DataFrame) -> DataFrame:
    counts = value_counts(raw, "category", "raw_value")
    return counts.select("raw_value", F.col("n_rows").cast("bigint"), canonical_category(F.col("raw_value")).alias("canonical"))


def profile_missing_city(raw: DataFrame) -> DataFrame:
    return missing_by(raw, "store_name", is_blank(F.col("store_city")))


# ---------------------------------------------------------------- quarantine

def classify(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with ``sale_date`` parsed and the first broken rule as ``reason``.

    One shuffle on transaction_id serves both the whole-row de-duplication and the
    duplicate-id test, so a hot store or product never concentrates rows in a task.
    """
    rows = raw.repartition("transaction_id").dropDuplicates()
    same_id = Window.partitionBy("transaction_id")
    # The date is parsed before the window, so the window materializes it once per
    # row and later filters and projections read the column instead of re-parsing.
    rows = rows.withColumn("sale_date", parse_date_multi(F.col("date"))).withColumn(
        "_copies", F.count(F.lit(1)).over(same_id))
    reason = F.when(F.col("_copies") > 1, F.lit("duplicate_id"))
    for name, broken in row_rules():
        reason = reason.when(broken, F.lit(name))
    return rows.withColumn("reason", reason).drop("_copies")


def accepted_rows(raw: DataFrame) -> DataFrame:
    return classify(raw).where(F.col("reason").isNull()).drop("reason")


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Rejected rows: ``transaction_id``, ``reason`` and the raw values that decided it."""
    return classify(raw).where(F.col("reason").isNotNull()).select(
        "transaction_id", "reason", "date", "units_sold", "unit_price", "category", "customer_id")


# ---------------------------------------------------------------- dimensions

def dim_date(accepted: DataFrame) -> DataFrame:
    dates = accepted.select(F.col("sale_date").alias("full_date")).distinct()
    d = F.col("full_date")
    small = T.ShortType()
    return dates.select(
        date_key(d).alias("date_key"), d,
        F.dayofmonth(d).cast(small).alias("day_of_month"),
        F.month(d).cast(small).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.year(d).cast(small).alias("year"),
        F.weekofyear(d).cast(small).alias("week_of_year"),
        F.quarter(d).cast(small).alias("quarter"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def store_city_counts(accepted: DataFrame) -> DataFrame:
    """Accepted rows per (store, trimmed non-blank city or null)."""
    return accepted.groupBy("store_name", blank_to_null(F.col("store_city")).alias("_city")).agg(F.count(F.lit(1)).alias("_n"))


def store_attributes_from_counts(counts: DataFrame, raw: DataFrame, geo: DataFrame) -> DataFrame:
    """Per store of ``counts``: majority city after imputation, and its state and region.

    ``counts`` holds accepted rows per (store, city); blank cities take the store's
    imputed city (from all raw rows) before the vote.
    """
    imputed = store_city_map(raw).select("store_name", F.col("city").alias("_imputed"))
    cities = (counts.join(imputed, "store_name", "left")
              .select("store_name", F.coalesce("_city", "_imputed").alias("_c"), "_n")
              .where(F.col("_c").isNotNull())
              .groupBy("store_name", "_c").agg(F.sum("_n").alias("_n")))
    best = cities.groupBy("store_name").agg(
        F.min_by(F.col("_c"), F.struct((-F.col("_n")).alias("n"), F.col("_c").alias("c"))).alias("city"))
    stores = counts.select("store_name").distinct()
    return (stores.join(best, "store_name", "left")
            .join(geo.select("city", "state", "region"), "city", "left")
            .select("store_name", "city", "state", "region"))


def store_attributes(accepted: DataFrame, raw: DataFrame, geo: DataFrame) -> DataFrame:
    """Per accepted store: majority city after trimming and imputation, and its state and region."""
    return store_attributes_from_counts(store_city_counts(accepted), raw, geo)


def dim_store(accepted: DataFrame, raw: DataFrame, geo: DataFrame) -> DataFrame:
    keyed = assign_keys(store_attributes(accepted, raw, geo), ["store_name"], "store_key")
    return keyed.select("store_key", F.format_string("STR%03d", "store_key").alias("store_id"),
                        "store_name", "city", "state", "region")


def latest_key() -> Column:
    """Order of 'latest' accepted rows: greatest sale date, then greatest transaction id."""
    return F.struct("sale_date", "transaction_id")


def product_attributes(accepted: DataFrame) -> DataFrame:
    """Per accepted product: canonical category and price of its latest accepted row."""
    return accepted.groupBy("product_name").agg(
        F.max_by(F.struct(canonical_category(F.col("category")).alias("category"),
                          F.col("unit_price").alias("catalogue_price")), latest_key()).alias("_p")
    ).select("product_name", "_p.category", "_p.catalogue_price")


def dim_product(accepted: DataFrame) -> DataFrame:
    keyed = assign_keys(product_attributes(accepted), ["product_name"], "product_key")
    return keyed.select("product_key", F.format_string("PRD%03d", "product_key").alias("product_id"),
                        "product_name", "category", "catalogue_price")


def dim_customer(accepted: DataFrame) -> DataFrame:
    ids = accepted.select("customer_id").distinct()
    return assign_keys(ids, ["customer_id"], "customer_key").select("customer_key", "customer_id")


def sale_measures(accepted: DataFrame) -> DataFrame:
    """Accepted rows with the fact's measures, keyed by business keys.

    The feed carries no discount, so ``discount_amount`` takes its column default
    (0.00); a feed that does carry one keeps its values.
    """
    withdefault = apply_defaults(accepted, {"discount_amount": F.lit(Decimal("0.00")).cast(AMOUNT)})
    total = (F.col("units_sold") * F.col("unit_price")).cast(AMOUNT)
    discount = F.col("discount_amount").cast(AMOUNT)
    return withdefault.select(
        "transaction_id", date_key(F.col("sale_date")).alias("date_key"), "sale_date", "store_name",
        "product_name", "customer_id", "units_sold", F.col("unit_price").alias("unit_price_at_sale"),
        total.alias("total_sale_amount"), discount.alias("discount_amount"),
        (total - discount).cast(AMOUNT).alias("net_sale_amount"),
    )


FACT_COLUMNS = ["sale_id", "transaction_id", "date_key", "store_key", "product_key", "customer_key", "units_sold",
                "unit_price_at_sale", "total_sale_amount", "discount_amount", "net_sale_amount"]


def fact_sales(measures: DataFrame, stores: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Resolve business keys to surrogate keys and number the sales 1..n by (date_key, transaction_id).

    Every sale stays: one whose store, product or customer has no dimension row gets a null key.
    """
    resolved = measures
    for dim, name, key in ((stores, "store_name", "store_key"), (products, "product_name", "product_key"),
                           (customers, "customer_id", "customer_key")):
        lookup = dim.select(F.col(name).alias("_name"), key)
        resolved = resolved.join(lookup, F.col(name).eqNullSafe(F.col("_name")), "left").drop("_name")
    numbered = assign_keys(resolved, ["date_key", "transaction_id"], "sale_id")
    return numbered.select(*FACT_COLUMNS)


def build_star(raw: DataFrame, geo: DataFrame, classified: DataFrame | None = None) -> dict[str, DataFrame]:
    """All star tables, each staged to reliable storage once its keys are assigned.

    Staging pins the keys (checks, writes and the fact's key lookups all read the
    same rows) and keeps the key-offset joins from being recomputed per use.
    ``classified`` may pass rows already run through ``classify`` and staged, which are
    read from there.
    """
    classified = classify(raw).checkpoint(eager=True) if classified is None else classified
    accepted = classified.where(F.col("reason").isNull()).drop("reason")
    dims = run_concurrently({
        "stores": lambda: dim_store(accepted, raw, geo).checkpoint(eager=True),
        "products": lambda: dim_product(accepted).checkpoint(eager=True),
        "customers": lambda: dim_customer(accepted).checkpoint(eager=True),
    })
    stores, products, customers = dims["stores"], dims["products"], dims["customers"]
    fact = fact_sales(sale_measures(accepted), stores, products, customers).checkpoint(eager=True)
    return {"dim_date": dim_date(accepted), "dim_store": stores, "dim_product": products,
            "dim_customer": customers, "fact_sales": fact}


# Star schema constraints checked before writing: primary keys, alternate keys,
# required columns, references and row conditions.
STAR_PRIMARY = {"dim_date": ["date_key"], "dim_store": ["store_key"], "dim_product": ["product_key"],
                "dim_customer": ["customer_key"], "fact_sales": ["sale_id"]}
STAR_UNIQUE = {"dim_date": ["full_date"], "dim_store": ["store_id"], "dim_product": ["product_id"],
               "dim_customer": ["customer_id"], "fact_sales": ["transaction_id"]}
STAR_REFERENCES = [("date_key", "dim_date"), ("store_key", "dim_store"), ("product_key", "dim_product"),
                   ("customer_key", "dim_customer")]
# Store and product keys may be null: such a sale names none.
FACT_REQUIRED = ["sale_id", "transaction_id", "date_key", "customer_key", "units_sold", "unit_price_at_sale", "total_sale_amount", "discount_amount", "net_sale_amount"]
FACT_CONDITION = "units_sold > 0 AND unit_price_at_sale > 0 AND discount_amount >= 0"


def check_star(star: dict[str, DataFrame]) -> dict[str, int]:
    """Violation counts of every star constraint (all zero means the tables may be written)."""
    checks = {}
    for t, cols in STAR_PRIMARY.items():
        checks[f"pk:{t}"] = C.primary_key_violations(star[t], cols)
    for t, cols in STAR_UNIQUE.items():
        checks[f"uq:{t}"] = C.unique_violations(star[t], cols)
    for col, dim in STAR_REFERENCES:
        checks[f"fk:{col}"] = C.foreign_key_violations(star["fact_sales"], col, star[dim], col)
    checks["not_null:fact_sales"] = C.not_null_violations(star["fact_sales"], FACT_REQUIRED)
    checks["check:fact_sales"] = C.predicate_violations(star["fact_sales"], FACT_CONDITION)
    return C.count_violations(checks)


def star_load_job(spark: SparkSession, raw_path: str, geo_path: str, output_path: str) -> dict:
    """Batch entry point: profile, clean, quarantine and load the star schema.

    Writes under ``output_path``: the three profiles, ``quarantine`` (rejected rows
    with reasons), the four dimensions and ``fact_sales`` partitioned by sale month.
    Every table is overwritten, so a rerun replaces the previous load completely.
    Raises before writing the star if a key, required column or row condition fails.
    """
    raw = spark.read.schema(RETAIL_TXNS).parquet(raw_path)
    geo = spark.read.parquet(geo_path)
    def out(name: str) -> str:
        return os.path.join(output_path, name)

    # The three profiles are independent scans of the feed: write them side by side.
    run_concurrently({
        "profile_date_formats": lambda: profile_date_formats(raw).write.mode("overwrite").parquet(
            out("profile_date_formats")),
        "profile_category_values": lambda: profile_category_values(raw).write.mode("overwrite").parquet(
            out("profile_category_values")),
        "profile_missing_city": lambda: profile_missing_city(raw).write.mode("overwrite").parquet(
            out("profile_missing_city")),
    })
    # Classify once: the quarantine table and the accepted rows both read the staged result.
    classified = classify(raw).checkpoint(eager=True)
    (classified.where(F.col("reason").isNotNull())
     .select("transaction_id", "reason", "date", "units_sold", "unit_price", "category", "customer_id")
     .write.mode("overwrite").parquet(out("quarantine")))
    star = build_star(raw, geo, classified)
    found = check_star(star)
    broken = {k: v for k, v in found.items() if v}
    if broken:
        raise ValueError(f"star tables break constraints: {broken}")
    writes = {name: (lambda name=name: star[name].write.mode("overwrite").parquet(out(name)))
              for name in ("dim_date", "dim_store", "dim_product", "dim_customer")}
    writes["fact_sales"] = lambda: (
        star["fact_sales"].withColumn("sale_month", F.call_function("div", F.col("date_key"), F.lit(100)).cast("int"))
        .write.mode("overwrite").partitionBy("sale_month").parquet(out("fact_sales")))
    run_concurrently(writes)
    return found


def load_star(spark: SparkSession, base: str, with_month: bool = False) -> dict[str, DataFrame]:
    """Run the star load for ``base``'s feed and return readers over the written tables.

    With ``with_month`` the fact keeps its ``sale_month`` partition column, so
    filters on it prune partitions.
    """
    out = work_dir(spark, "star")
    star_load_job(spark, os.path.join(base, "retail_txns.parquet"), os.path.join(base, "store_geo.parquet"), out)
    tables = {name: spark.read.parquet(os.path.join(out, name))
              for name in ("dim_date", "dim_store", "dim_product", "dim_customer")}
    fact = spark.read.parquet(os.path.join(out, "fact_sales"))
    tables["fact_sales"] = fact.select(*FACT_COLUMNS, *(["sale_month"] if with_month else []))
    return tables


_STARS: dict[tuple[str, str], tuple] = {}  # (application, folder of tables) -> (state of its files, folder of the star)


def _files_state(spark: SparkSession, *paths: str) -> tuple:
    """Number of files and a digest of their paths, sizes and times; contents are not read."""
    files = spark.read.format("binaryFile").load(list(paths))
    digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return tuple(files.agg(F.count(F.lit(1)), digest).first())


def stored_star(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Readers over the star that this application has loaded from ``base``'s feed, for reports.

    The first report loads it; it is loaded again when files of the feed or of the
    city lookup have changed.  The fact keeps its ``sale_month`` partition column.
    """
    sources = [os.path.join(base, "retail_txns.parquet"), os.path.join(base, "store_geo.parquet")]
    key, state = (spark.sparkContext.applicationId, base), _files_state(spark, *sources)
    known, out = _STARS.get(key, (None, None))
    if known != state or not _path_exists(spark, os.path.join(out, "fact_sales", "_SUCCESS")):
        out = work_dir(spark, "star")
        star_load_job(spark, *sources, out)
        _STARS[key] = (state, out)
    return {name: spark.read.parquet(os.path.join(out, name)) for name in STAR_PRIMARY}


# ---------------------------------------------------------------- incremental loads

def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


LOADED_DATES = "date_key int, load_no bigint, n_rows bigint, digest decimal(38,0)"


def _loaded_dates(spark: SparkSession, log_path: str) -> tuple[dict, int]:
    """Row count and digest of every date as last loaded (one small row per day), and the number of the last load."""
    if not _path_exists(spark, log_path):
        return {}, 0
    latest = spark.read.schema(LOADED_DATES).parquet(log_path).groupBy("date_key").agg(
        F.max_by(F.struct("n_rows", "digest"), "load_no").alias("state"), F.max("load_no").alias("load_no")).collect()
    return {r.date_key: r.state and tuple(r.state) for r in latest}, max((r.load_no or 0 for r in latest), default=0)


def _date_states(sales: DataFrame) -> dict:
    """Row count and order-free digest of all values for each sale date (one small row per day)."""
    # The hash passes over nulls, so which values are null is hashed too.
    row = F.xxhash64(*sales.columns, *[F.col(c).isNull() for c in sales.columns]).cast("decimal(38,0)")
    states = sales.groupBy("date_key").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(row).alias("digest"))
    return {r.date_key: (r.n_rows, r.digest) for r in states.collect()}


def daily_fact_load_job(spark: SparkSession, raw_path: str, output_path: str, max_dates: int | None = None,
                        dates_per_write: int = 92) -> int:
    """Load accepted sales by sale date, in ascending date order, into ``fact_by_date``.

    Each sale date is its own partition.  Pending dates are written in ascending
    groups of at most ``dates_per_write`` with dynamic partition overwrite, so
    rerunning a date replaces only that date; a group's dates are recorded in
    ``loaded_dates`` after its write completes, with the count and a digest of their
    rows, and a restarted run continues at the first date not yet recorded.  A date
    whose rows have changed since, as by a sale that arrived late or is rejected now, is
    loaded again, so the feed must hold all sales of every date in it; dates that it
    lacks stay as loaded.  The accepted rows are staged once to reliable storage, so no write
    overwrites what it reads.  ``max_dates`` stops after that many dates, those loaded
    again included.  Returns the number of dates loaded.

    Keys in this table are business keys (store name, product name, customer id),
    so loading a new date never renumbers earlier facts.
    """
    raw = spark.read.schema(RETAIL_TXNS).parquet(raw_path)
    staged = sale_measures(accepted_rows(raw)).checkpoint(eager=True)
    fact_path = os.path.join(output_path, "fact_by_date")
    log_path = os.path.join(output_path, "loaded_dates")
    done, last_load = _loaded_dates(spark, log_path)
    states = _date_states(staged)
    # Dates whose sales have all been rejected since they were loaded.
    gone = [k for k, state in done.items() if k not in states and (state is None or state[0])]
    if gone:
        in_feed = raw.select(date_key(parse_date_multi(F.col("date"))).alias("date_key")).where(F.col("date_key").isin(gone)).distinct()
        states |= {r.date_key: (0, None) for r in in_feed.collect()}
    pending = sorted(k for k, state in states.items() if done.get(k) != state)
    if max_dates is not None:
        pending = pending[:max_dates]
    for i in range(0, len(pending), dates_per_write):
        group = pending[i:i + dates_per_write]
        for emptied in (k for k in group if not states[k][0]):
            staged.where(F.lit(False)).drop("sale_date", "date_key").write.mode("overwrite").parquet(f"{fact_path}/date_key={emptied}")
        (staged.where(F.col("date_key").isin(group)).drop("sale_date")
         .repartition("date_key")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date_key").parquet(fact_path))
        spark.createDataFrame([(k, last_load + 1, *states[k]) for k in group], LOADED_DATES).write.mode("append").parquet(log_path)
    return len(pending)


INCREMENTAL_COLUMNS = ["transaction_id", "date_key", "store_name", "product_name", "customer_id", "units_sold",
                       "unit_price_at_sale", "total_sale_amount", "discount_amount", "net_sale_amount"]


def daily_fact_load(spark: SparkSession, base: str) -> DataFrame:
    """Load ``base``'s feed date by date (restarting once midway) and return the final fact rows."""
    out = work_dir(spark, "daily_facts")
    raw_path = os.path.join(base, "retail_txns.parquet")
    daily_fact_load_job(spark, raw_path, out, max_dates=5)
    daily_fact_load_job(spark, raw_path, out)
    return spark.read.parquet(os.path.join(out, "fact_by_date")).select(*INCREMENTAL_COLUMNS)


# ---------------------------------------------------------------- dimension upsert

def upsert_dimension(existing: DataFrame, staged: DataFrame, key: str, surrogate: str, attrs: list[str],
                     order_by: list[str]) -> DataFrame:
    """Merge staged rows into a dimension on business ``key``.

    Existing rows keep their surrogate key and take the staged attributes; new rows
    get keys after the largest existing key in ``order_by`` order.  Rows are never
    deleted.
    """
    from tillroll.operators.keys import continue_keys
    incoming = staged.select(key, *[F.col(a).alias(f"_s_{a}") for a in attrs], F.lit(True).alias("_staged"))
    current = existing.join(incoming, key, "left").select(
        key, surrogate, *[F.when(F.col("_staged"), F.col(f"_s_{a}")).otherwise(F.col(a)).alias(a) for a in attrs])
    fresh = staged.join(existing.select(key), key, "left_anti")
    added = continue_keys(fresh, existing, surrogate, order_by)
    return current.unionByName(added.select(key, surrogate, *attrs))


def store_upsert_job(spark: SparkSession, existing_path: str, staged: DataFrame, new_snapshot_path: str) -> DataFrame:
    """Merge staged store attributes into the store dimension at ``existing_path``.

    The merged dimension is written as a new snapshot; the existing snapshot is
    untouched, so readers see either the old or the complete new dimension.
    """
    existing = spark.read.parquet(existing_path)
    merged = upsert_dimension(existing.drop("store_id"), staged, "store_name", "store_key",
                              ["city", "state", "region"], ["store_name"])
    merged = merged.select("store_key", F.format_string("STR%03d", "store_key").alias("store_id"), "store_name",
                           "city", "state", "region")
    merged.write.mode("overwrite").parquet(new_snapshot_path)
    return spark.read.parquet(new_snapshot_path)
