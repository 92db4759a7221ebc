from pyspark.sql import functions as F

from tillroll.operators import constraints as C
from tillroll.operators.keys import assign_keys, continue_keys


def test_assign_keys_dense_and_partition_independent(spark):
    ids = [f"id{i:04d}" for i in range(997)]
    df = spark.createDataFrame([(i, i[::-1]) for i in ids], "k string, other string")
    a = {r.k: r.key for r in assign_keys(df.repartition(7), ["k"], "key").collect()}
    b = {r.k: r.key for r in assign_keys(df.repartition(2), ["k"], "key", partitions=5).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 998))
    assert a == {k: i + 1 for i, k in enumerate(sorted(ids))}


def test_continue_keys_after_existing(spark):
    existing = spark.createDataFrame([("b", 1), ("d", 2)], "k string, key bigint")
    fresh = spark.createDataFrame([("a",), ("c",)], "k string")
    got = {r.k: r.key for r in continue_keys(fresh, existing, "key", ["k"]).collect()}
    assert got == {"a": 3, "c": 4}


def test_constraint_checks_find_planted_violations(spark):
    df = spark.createDataFrame(
        [("o1", "c1", 1), ("o1", "c1", 1), ("o2", None, 0), (None, "c9", 2), (None, "c2", -1)],
        "order_id string, customer_id string, qty int")
    pk = {(r.order_id, r.n_rows) for r in C.primary_key_violations(df, ["order_id"]).collect()}
    assert pk == {("o1", 2), (None, 2)}
    uq = {(r.customer_id, r.n_rows) for r in C.unique_violations(df, ["customer_id"]).collect()}
    assert uq == {("c1", 2)}
    nulls = {r.column_name: r.null_rows for r in C.null_counts(df).collect()}
    assert nulls == {"order_id": 2, "customer_id": 1, "qty": 0}
    parents = spark.createDataFrame([("c1",), ("c2",)], "customer_id string")
    fk = {(r.customer_id, r.n_rows) for r in C.foreign_key_violations(df, "customer_id", parents, "customer_id").collect()}
    assert fk == {("c9", 1)}
    bad = C.predicate_violations(df.withColumn("qty", F.when(F.col("qty") == 2, None).otherwise(F.col("qty"))), "qty > 0")
    assert sorted(r.qty for r in bad.collect()) == [-1, 0]
    lengths = {r.column_name: r.violating_rows for r in C.length_violations(df, {"order_id": 1, "customer_id": 2}).collect()}
    assert lengths == {"order_id": 3, "customer_id": 0}


def test_rank_within_matches_row_number(spark):
    from pyspark.sql import Window

    from tillroll.operators.keys import rank_within

    rows = [(g, i, (i * 7919) % 101) for g in ("a", "b", "c") for i in range(300 if g == "a" else 17)]
    df = spark.createDataFrame(rows, "g string, id int, score int")
    mine = {(r.g, r.id): r.pos for r in rank_within(df, "g", [F.desc("score"), F.asc("id")], "pos", partitions=7).collect()}
    w = Window.partitionBy("g").orderBy(F.desc("score"), F.asc("id"))
    want = {(r.g, r.id): r.pos for r in df.withColumn("pos", F.row_number().over(w)).collect()}
    assert mine == want


def test_ranked_rows_stay_where_they_are(spark):
    from tillroll.operators.keys import rank_within

    ranked = rank_within(spark.range(1000).selectExpr("id % 3 AS g", "id"), "g", ["id"], "pos")
    assert "SortMergeJoin" not in ranked._jdf.queryExecution().executedPlan().toString()
    assert ranked.where("pos != id div 3 + 1").isEmpty()
