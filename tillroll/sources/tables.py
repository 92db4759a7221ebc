"""Declared schemas of the retail and operations tables, and a reader that applies them.

Reading Parquet with a declared schema pins column types (money stays decimal,
timestamps stay instants) and lets the scan prune every column a job never uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()


def money(precision: int) -> T.DecimalType:
    return T.DecimalType(precision, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FLAT_ORDERS = _schema(
    ("order_id", S), ("customer_id", S), ("customer_name", S), ("customer_email", S),
    ("customer_city", S), ("product_id", S), ("product_name", S), ("category", S),
    ("unit_price", money(10)), ("quantity", I), ("order_date", DT), ("sales_rep_id", S),
    ("sales_rep_name", S), ("sales_rep_email", S), ("office_address", S),
)
PRODUCT_CATALOG = _schema(("product_id", S), ("product_name", S), ("category", S), ("unit_price", money(10)))
REP_ROSTER = _schema(("sales_rep_id", S), ("sales_rep_name", S), ("sales_rep_email", S), ("office_address", S))
RETAIL_TXNS = _schema(
    ("transaction_id", S), ("date", S), ("store_name", S), ("store_city", S), ("product_name", S),
    ("category", S), ("units_sold", I), ("unit_price", money(12)), ("customer_id", S),
)
STORE_GEO = _schema(("city", S), ("state", S), ("region", S))
LAKE_CUSTOMERS = _schema(("customer_id", S), ("name", S), ("city", S), ("signup_date", DT), ("email", S))
LAKE_ORDERS = _schema(
    ("order_id", S), ("customer_id", S), ("order_date", S), ("status", S),
    ("total_amount", L), ("num_items", L),
)
LAKE_ORDER_LINES = _schema(
    ("line_item_id", S), ("order_id", S), ("product_id", S), ("product_name", S), ("category", S),
    ("quantity", I), ("unit_price", money(12)), ("total_price", money(14)),
)
PRICE = _schema(("amount", L), ("currency", S), ("discount_percent", I), ("effective_price", L))
STOCK = _schema(("available", B), ("quantity", I), ("warehouse_location", S))
RATINGS = _schema(("average", D), ("count", L))
PRODUCT_DOCS = _schema(
    ("_id", S), ("batch_id", L), ("batch_pos", I), ("sku", S), ("category", S), ("name", S),
    ("brand", S), ("description", S), ("price", PRICE), ("stock", STOCK), ("ratings", RATINGS),
    ("images", T.ArrayType(S)), ("tags", T.ArrayType(S)), ("specifications", S),
    ("created_at", TS), ("updated_at", TS),
)
SENTENCES = _schema(
    ("sent_id", L), ("kind", S), ("topic", S), ("text", S), ("embedding", T.ArrayType(T.FloatType())),
)
PATIENT_PROFILES = _schema(
    ("patient_id", L), ("mrn", S), ("age", I), ("sex", S), ("ward", S), ("admitted_at", TS),
    ("discharged_at", TS), ("bmi", D), ("conditions", T.ArrayType(S)),
)
VITAL_READINGS = _schema(
    ("reading_id", L), ("patient_id", L), ("device_id", S), ("metric", S), ("value", D),
    ("unit", S), ("event_ts", TS), ("ingest_ts", TS),
)
DOCUMENTS = _schema(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L))
ENCODER_PIECES = _schema(("piece", S), ("vector", T.ArrayType(T.FloatType())))
AGREEMENTS = _schema(("agreement_id", L), ("title", S), ("text", S))
QUESTIONS = _schema(("question_id", L), ("text", S))

SCHEMAS: dict[str, T.StructType] = {
    "flat_orders": FLAT_ORDERS,
    "product_catalog": PRODUCT_CATALOG,
    "rep_roster": REP_ROSTER,
    "retail_txns": RETAIL_TXNS,
    "store_geo": STORE_GEO,
    "lake_customers": LAKE_CUSTOMERS,
    "lake_orders": LAKE_ORDERS,
    "lake_order_lines": LAKE_ORDER_LINES,
    "product_docs": PRODUCT_DOCS,
    "sentences": SENTENCES,
    "patient_profiles": PATIENT_PROFILES,
    "vital_readings": VITAL_READINGS,
    "documents": DOCUMENTS,
    "encoder_pieces": ENCODER_PIECES,
    "agreements": AGREEMENTS,
    "questions": QUESTIONS,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base``, applying its declared schema when known."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))
