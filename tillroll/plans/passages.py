"""A stored index of text passages with their vectors, kept up to date by what changed.

Each run adds a folder of passages and then a folder of state, which makes the run
count:

* ``passages/run=N``: the passages of the texts that were new or changed in run N
* ``state/run=N``: for every text now in the index its fingerprint and the run that encoded it
* ``replaced/run=N``: texts and runs whose passages no longer count

A run that stops half-way leaves no complete state; its passages are never read, and the
next run does its work under a number of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.encoders import PieceEncoder, embed, piece_encoder
from tillroll.operators import similarity
from tillroll.operators.keys import assign_keys
from tillroll.operators.passages import chunk, spread
from tillroll.session import work_dir
from tillroll.sources.tables import read_table

SIZE, OVERLAP = 250, 50


def _runs(spark: SparkSession, path: str) -> tuple[list[int], int]:
    """Numbers of the complete runs, ascending, and the first number that no run has used."""
    paths = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = paths(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = files.globStatus(paths(f"{path}/*/run=*")) or []
    begun = [int(status.getPath().getName()[4:]) for status in found]
    complete = [int(status.getPath().getParent().getName()[4:]) for status in files.globStatus(paths(f"{path}/state/run=*/_SUCCESS")) or []]
    return sorted(complete), max(begun, default=-1) + 1


def fingerprint(text: Column, encoder: PieceEncoder, size: int, overlap: int) -> Column:
    """Changes with the text, the way it is split and the encoder."""
    return F.sha2(F.concat_ws("|", F.lit(encoder.fingerprint()), F.lit(size), F.lit(overlap), text), 256)


def load_index(texts: DataFrame, encoder: PieceEncoder, path: str, key: str, text: str = "text", size: int = SIZE, overlap: int = OVERLAP) -> dict:
    """Bring the index at ``path`` in line with ``texts`` (``key``, ``text``); only new and changed texts are split and encoded.

    Returns how many texts were ``encoded``, ``kept`` and ``dropped``.  Rows without a key
    or without a word have no passages.  Of rows with the same key and different texts the one
    with the smallest fingerprint counts.  One run at a time may write to an index.
    """
    spark = texts.sparkSession
    complete, run = _runs(spark, path)
    texts = texts.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.col("key").isNotNull() & F.col("text").rlike(r"\S"))
    texts = texts.withColumn("print", fingerprint(F.col("text"), encoder, size, overlap))
    now = texts.groupBy("key").agg(F.min("print").alias("print"))
    kind = f"key {now.schema['key'].dataType.simpleString()}"
    old = spark.read.parquet(f"{path}/state/run={complete[-1]}") if complete else spark.createDataFrame([], f"{kind}, print string, encoded_in int")
    replaced = spark.read.parquet(f"{path}/replaced/run={complete[-1]}") if complete else old.select("key", "encoded_in")

    state = now.join(old, ["key", "print"], "left").withColumn("encoded_in", F.coalesce("encoded_in", F.lit(run)))
    state = state.select("key", "print", "encoded_in").checkpoint()
    changed = state.where(F.col("encoded_in") == run)
    gone = old.join(state, ["key", "encoded_in"], "left_anti").select("key", "encoded_in")
    fresh = texts.join(changed.select("key", "print"), ["key", "print"]).dropDuplicates(["key"])
    passages = embed(chunk(spread(fresh, "key"), "key", "text", size, overlap), F.col("text"), encoder)
    passages.write.parquet(f"{path}/passages/run={run}")
    replaced.unionByName(gone).write.parquet(f"{path}/replaced/run={run}")
    state.write.parquet(f"{path}/state/run={run}")
    encoded, total = changed.count(), state.count()
    return {"encoded": encoded, "kept": total - encoded, "dropped": gone.join(state, "key", "left_anti").count()}


def read_index(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The passages that count now: (``key``, chunk_no, start_word, n_words, text, embedding)."""
    complete, _ = _runs(spark, path)
    if not complete:
        raise ValueError(f"no passage index at {path}")
    replaced = spark.read.parquet(f"{path}/replaced/run={complete[-1]}").withColumnRenamed("encoded_in", "run")
    passages = spark.read.parquet(f"{path}/passages").where(F.col("run").isin(complete))
    return passages.join(replaced, ["key", "run"], "left_anti").select(F.col("key").alias(key), "chunk_no", "start_word", "n_words", "text", "embedding")


def agreement_index(spark: SparkSession, base: str) -> DataFrame:
    """The stored passage index of the agreements, loaded and read back."""
    path = work_dir(spark, "passage_index")
    load_index(read_table(spark, base, "agreements"), piece_encoder(read_table(spark, base, "encoder_pieces")), path, "agreement_id")
    return read_index(spark, path, "agreement_id")


def answers(questions: DataFrame, passages: DataFrame, encoder: PieceEncoder, key: str, k: int = 3) -> DataFrame:
    """The ``k`` passages nearest in meaning to each of ``questions`` (question_id, text), with their source for citation.

    Questions without a word that the encoder knows have no answer.  Equal scores go by ``key`` and passage.
    """
    asked = embed(questions, F.col("text"), encoder).where(F.exists("embedding", lambda x: x != 0)).select("question_id", "embedding").checkpoint()
    passages = assign_keys(passages, [key, "chunk_no"], "passage").checkpoint()
    best = similarity.top_k(asked, passages, "question_id", "passage", "embedding", k)
    cited = passages.select(F.col("passage").alias("sent_id"), key, "chunk_no", "start_word", "text")
    return best.join(cited, "sent_id").select(F.col("query_id").alias("question_id"), "rank", key, "chunk_no", "start_word", "score", "text")


def retrieve_passages(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """For each question about the agreements, the ``k`` passages of the stored index that are nearest to it in meaning."""
    encoder = piece_encoder(read_table(spark, base, "encoder_pieces"))
    return answers(read_table(spark, base, "questions"), agreement_index(spark, base), encoder, "agreement_id", k)
