"""Prepare a corpus for training: drop toxic texts and copies, mix the sources, encode.

Each stage takes (spark, docs, folder of tables) and returns the documents that go
on; the last adds token ids.  Results are written as Parquet between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import exact_copies, mixing, near_copies, pieces, queries, toxicity
from tillroll.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not likely toxic by a model learned from the labels."""
    scored = toxicity.score(docs, queries.toxicity_model(spark, docs, folder))
    return scored.filter(scored["score"] < toxicity.LIMIT).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One of each group of texts that are equal but for white space."""
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One of each group of texts that share most of their word n-grams."""
    return near_copies.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The stretches of documents that the mix takes, repeats included."""
    return mixing.mix(docs).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every stretch and the text they decode to."""
    return pieces.encode_and_decode(docs, pieces.model_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
