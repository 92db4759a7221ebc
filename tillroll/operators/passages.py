"""Text passages and keyword matching, as column expressions over whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import letter_digit_words, whitespace_words


def chunk(df: DataFrame, id_col: str, text_col: str, size: int = 250, overlap: int = 50) -> DataFrame:
    """Overlapping word passages of every document.

    Passage i starts at word i * (size - overlap) and holds up to ``size`` words; a
    passage is emitted for i = 0 and for each later start with start + overlap below
    the word count, so consecutive passages share exactly ``overlap`` words and every
    word is covered.  Output: id, chunk_no, start_word, n_words, text.
    """
    if not 0 <= overlap < size:
        raise ValueError("need 0 <= overlap < size")
    step = size - overlap
    words = whitespace_words(F.col(text_col))
    n = F.size("_w")
    last = F.greatest(F.lit(0), F.floor((n - overlap - 1) / step).cast("int"))

    def passage(i):
        start = i * step
        return F.struct(i.alias("chunk_no"), start.alias("start_word"),
                        F.least(F.lit(size), n - start).alias("n_words"),
                        F.array_join(F.slice("_w", start + 1, size), " ").alias("text"))

    # Each document's passages are built in one expression over its word array and
    # then unnested, so the word array is not copied into every passage row.
    with_words = df.select(F.col(id_col), words.alias("_w")).where(F.col("_w").isNotNull() & (F.size("_w") > 0))
    return with_words.select(id_col, F.inline(F.transform(F.sequence(F.lit(0), last), passage))).select(
        id_col, F.col("chunk_no").cast("int"), F.col("start_word").cast("int"), F.col("n_words").cast("int"), "text")


def spread(df: DataFrame, key: str) -> DataFrame:
    """Spread rows over the cluster's task slots when the input arrives in fewer splits.

    Splitting and encoding whole texts is CPU-heavy per row; a source stored as a
    few large files would otherwise leave most slots idle.  Rows are hashed on
    their id, which is deterministic on retry without sorting the texts.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots, key) if df.rdd.getNumPartitions() < slots else df


def keyword_matches(df: DataFrame, id_col: str, text_col: str, terms: list[str]) -> DataFrame:
    """Rows containing any of ``terms`` as whole words (case-insensitive): id and ``matched_terms``."""
    wanted = sorted({t.lower() for t in terms})
    if not wanted:
        raise ValueError("terms must not be empty")
    words = F.array_distinct(letter_digit_words(F.col(text_col)))
    hits = F.size(F.array_intersect(words, F.array(*[F.lit(t) for t in wanted])))
    return df.select(F.col(id_col), hits.cast("int").alias("matched_terms")).where(F.col("matched_terms") > 0)
