"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    alignment, chat_format, chosen_paths, exact_copies, mixing, near_copies, pieces, posting_lists, ranked_search, repeats, shards, token_files, toxicity,
)
from tillroll.llm.common import broadcast_if_small, stored, stored_table, with_row
from tillroll.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with SentencePiece, decode it again, and give digests of both."""
    coded = pieces.encode_and_decode(_table(spark, folder, "documents").select("doc_id", "text"), pieces.model_file())
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes, beside its source's size and target."""
    docs = with_row(_table(spark, folder, "documents").select("doc_id", "source", "text"), "row_no")
    taken = mixing.mix(docs).groupBy("row_no").agg(F.sum(mixing.word_count(F.col("text"))).alias("taken"))
    sized = stored(docs.select("row_no", "doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    targets = mixing.source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = targets.select(F.col("source").alias("_source"), "source_size", "target")
    return (
        sized.join(taken, "row_no", "left").join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("bigint")).alias("taken"))
    )


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy that stays in its place, and a digest of its text without white space."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_sha256", F.sha2(exact_copies.squeezed(F.col("text")), 256))
    return exact_copies.mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_file_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and read back where each document lies, with a checksum of its ids."""
    path = work_dir(spark, "token-files")
    token_files.write_tokens(_table(spark, folder, "documents"), path, token_files.tokenizer_file(), end_id=2)
    read = token_files.read_tokens(spark, path, value=token_files.ids_checksum("ids").alias("ids_crc32"))
    return read.select("doc_id", "start", "n_tokens", "ids_crc32")


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the class of similar documents it belongs to and its number of links."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return near_copies.mark_near_copies(docs).select("doc_id", "class_id", "n_links", "class_row")


def _held_out(key: str) -> Column:
    """The third of the documents whose labels no model learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> dict:
    """The lexicon learned from the labels that are not held out."""
    return toxicity.learn(toxicity.with_labels(docs, _table(spark, folder, "labels").filter(~_held_out("doc_id"))))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the chance that it is toxic."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, docs, folder))
    return scored.select("doc_id", F.coalesce(_held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= toxicity.LIMIT).cast("int").alias("predicted"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents in shards of bounded size and read back where each lies."""
    path = work_dir(spark, "shards")
    shards.write_shards(_table(spark, folder, "documents"), path)
    rows = spark.read.parquet(path).select("doc_id", "shard", "n_bytes")
    totals = stored(rows.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"), F.count(F.lit(1)).alias("shard_rows")))
    return rows.join(broadcast_if_small(totals), "shard").select("doc_id", "shard", "n_bytes", "shard_bytes", "shard_rows")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and give, per conversation, digests of what the result holds."""
    read = chat_format.read_chats(chat_format.format_chats(conversations))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = read.select("conv_id", F.size("turns").alias("n"), F.length("text").alias("chars"),
                        F.struct("window", lines.alias("turns"), F.array_join("learned", "").alias("learned")).alias("part"))
    whole = parts.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.array_sort(F.collect_list("part")).alias("parts"))
    learned = F.array_join("parts.learned", "")
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
                        F.length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return posting_lists.search(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """For every document how many of its bytes earlier documents have already, and a digest of the rest."""
    marked = repeats.mark_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return marked.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                         (F.size("cuts") / 2).cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that rank highest for the words of each benchmark item."""
    return ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers fit together in every document, and how common its pairs of tokens are."""
    aligned = alignment.align(_table(spark, folder, "documents"), token_files.tokenizer_file(), pieces.model_file())
    aligned = stored_table(aligned.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups"), "alignment")
    rows = aligned.drop("links").join(alignment.score_links(aligned), "row", "left").na.fill(0, ["n_links", "n_best", "count_sum"])
    return rows.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the group of similar documents it belongs to, and whether it stands for the group."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return chosen_paths.group_similar(docs).select("doc_id", "n_shingles", "component_id", "kept")
