from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators import tables as O


def test_top_k_tie_modes(spark):
    df = spark.createDataFrame([("a", 10), ("b", 9), ("c", 9), ("d", 8), ("e", 7)], "id string, v int")
    assert [r.id for r in O.top_k(df, 2, [F.desc("v"), F.asc("id")]).collect()] == ["a", "b"]
    assert sorted(r.id for r in O.top_k(df, 2, [F.desc("v")], ties="rank").collect()) == ["a", "b", "c"]
    assert sorted(r.id for r in O.top_k(df, 3, [F.desc("v")], ties="rank").collect()) == ["a", "b", "c"]
    assert sorted(r.id for r in O.top_k(df, 3, [F.desc("v")], ties="dense").collect()) == ["a", "b", "c", "d"]


def test_period_change_previous_row_and_zero(spark):
    rows = [(1, Decimal("100.00")), (2, Decimal("0.00")), (4, Decimal("50.00")), (5, Decimal("75.00"))]
    df = spark.createDataFrame(rows, "m int, v decimal(24,2)")
    got = [(r.m, r.prev_v, r.change_amount, r.change_pct)
           for r in O.period_change(df, "v", ["m"]).orderBy("m").collect()]
    assert got == [(1, None, None, None), (2, Decimal("100.00"), Decimal("-100.00"), Decimal("-100.00")),
                   (4, Decimal("0.00"), Decimal("50.00"), None), (5, Decimal("50.00"), Decimal("25.00"), Decimal("50.00"))]


def test_defaults_keys_imputation_and_alignment(spark):
    df = spark.createDataFrame([("s1", "Pune"), ("s1", " "), ("s2", None), ("s3", "A"), ("s3", "B"), ("s3", None)],
                               "store string, city string")
    filled = {(r.store, r.city) for r in O.impute_by_key(df, "store", "city").collect()}
    assert filled == {("s1", "Pune"), ("s2", None), ("s3", "A"), ("s3", "B"), ("s3", None)}
    with_default = O.apply_defaults(spark.createDataFrame([(1, None)], "a int, b int"),
                                    {"b": F.lit(5), "c": F.lit(0)}).first()
    assert (with_default.b, with_default.c) == (None, 0)
    dim = spark.createDataFrame([("x", 1), ("y", 2)], "code string, code_key bigint")
    fact = spark.createDataFrame([("x", 10), ("z", 20)], "code string, amount int")
    ok, missing = O.resolve_keys(fact, dim, "code", "code_key")
    assert [(r.code_key, r.amount) for r in ok.collect()] == [(1, 10)]
    assert [r.code for r in missing.collect()] == ["z"]
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("total", T.LongType()),
                           T.StructField("n", T.LongType())])
    old = spark.createDataFrame([("o1", 5)], "id string, order_total bigint")
    assert [tuple(r) for r in O.align_to_schema(old, schema, {"order_total": "total"}).collect()] == [("o1", 5, None)]
