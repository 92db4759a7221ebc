"""The source mix does not depend on how its input is spread over files and tasks."""

from pyspark.sql import functions as F

from tillroll.llm import queries


def test_mix_is_the_same_for_other_file_splits(spark, tmp_path):
    words = F.array_join(F.transform(F.sequence(F.lit(1), F.col("id") % 90 + 1), lambda i: F.concat(F.lit("w"), F.col("id") + i)), " ")
    docs = spark.range(300).select(F.col("id").alias("doc_id"), words.alias("text"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"))
    docs = docs.unionByName(docs.where("doc_id < 5"))  # rows repeated whole
    results = []
    for n in (1, 7):
        docs.repartition(n, "text").write.parquet(f"{tmp_path}/{n}/documents.parquet")
        results.append(sorted(tuple(r) for r in queries.mixed_words(spark, f"{tmp_path}/{n}").collect()))
    assert results[0] == results[1]
    assert sum(r.taken > 0 for r in queries.mixed_words(spark, f"{tmp_path}/1").collect()) > 200
