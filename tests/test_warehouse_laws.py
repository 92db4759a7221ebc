import os

from pyspark.sql import functions as F

from tillroll.plans import warehouse as W
from tillroll.sources.tables import read_table


def test_quarantine_partitions_distinct_rows_and_fact_keeps_totals(spark, odd):
    raw = read_table(spark, odd, "retail_txns")
    classified = W.classify(raw)
    accepted = classified.where("reason IS NULL")
    rejected = W.quarantined_rows(raw)
    assert accepted.count() + rejected.count() == raw.dropDuplicates().count()
    assert accepted.join(rejected, "transaction_id", "left_semi").isEmpty()
    assert accepted.groupBy("transaction_id").count().where("count > 1").isEmpty()
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"duplicate_id", "bad_date", "bad_units", "bad_price", "bad_category", "missing_customer"}

    geo = read_table(spark, odd, "store_geo")
    star = W.build_star(raw, geo)
    fact = star["fact_sales"]
    want = accepted.agg(F.sum(F.col("units_sold") * F.col("unit_price"))).first()[0]
    assert fact.agg(F.sum("total_sale_amount")).first()[0] == want
    n = fact.count()
    assert sorted(r.sale_id for r in fact.select("sale_id").collect()) == list(range(1, n + 1))
    for col, dim in W.STAR_REFERENCES:
        assert fact.join(star[dim], col, "left_anti").isEmpty()
    assert all(v == 0 for v in W.check_star(star).values())


def test_product_dimension_takes_latest_accepted_row(spark, odd):
    raw = read_table(spark, odd, "retail_txns")
    accepted = W.accepted_rows(raw)
    dim = {r.product_name: r for r in W.dim_product(accepted).collect()}
    latest = (accepted.groupBy("product_name")
              .agg(F.max_by("unit_price", F.struct("sale_date", "transaction_id")).alias("p")).collect())
    for r in latest:
        assert dim[r.product_name].catalogue_price == r.p
    names = sorted(dim)
    assert [dim[n].product_key for n in names] == list(range(1, len(names) + 1))
    assert dim[names[0]].product_id == "PRD001"


def test_upsert_keeps_keys_and_appends_new_stores(spark):
    existing = spark.createDataFrame([(1, "B store", "X", "s1", "East"), (2, "D store", "Y", "s2", "West")],
                                     "store_key bigint, store_name string, city string, state string, region string")
    staged = spark.createDataFrame([("B store", "Z", "s9", "North"), ("A store", "X", "s1", "East"),
                                    ("C store", None, None, None)],
                                   "store_name string, city string, state string, region string")
    got = {r.store_name: (r.store_key, r.city, r.region)
           for r in W.upsert_dimension(existing, staged, "store_name", "store_key", ["city", "state", "region"],
                                       ["store_name"]).collect()}
    assert got == {"B store": (1, "Z", "North"), "D store": (2, "Y", "West"), "A store": (3, "X", "East"),
                   "C store": (4, None, None)}


def test_star_reads_staged_rows_where_they_are(spark, odd, monkeypatch):
    from tillroll.plans import warehouse as W
    from tillroll.sources.tables import read_table

    raw, stored = W.raw_feed(spark, odd), []
    classified = W.classify(raw).checkpoint()
    store = type(raw).checkpoint
    monkeypatch.setattr(type(raw), "checkpoint", lambda self, *a, **named: (stored.append(self.columns), store(self, *a, **named))[1])
    star = W.build_star(raw, read_table(spark, odd, "store_geo"), classified)
    assert stored and not any("store_city" in columns for columns in stored)
    assert star["fact_sales"].count() == classified.where("reason is null").count()
