"""Ranked lexical search without random access (NRA) over impact-sorted posting lists.

The documents are cut into segments.  Within a segment every query term has a list
of the documents that hold it, those it counts most for first.  A query reads its
lists in step, from the top: what a document got so far is the lower end of its
score, and what the unread rest of the lists could still add gives the upper end.
Reading ends when no document that may rank has an open interval.  The best of all
segments are the best of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import stored
from tillroll.session import ship_package

QUERY_BYTES = 16 << 20  # text of the queries that are searched at once
SEGMENT_POSTINGS = 2_000_000
FIRST_READ = 32
# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z count as a-z.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """All terms of the text in UTF-8, repeats included; none for null."""
    return (text or "").encode().translate(FOLDED).split()


def _counts(texts: pa.Array, vocabulary: dict[bytes, int]) -> pa.Array:
    """For each text its number of terms, and the vocabulary's terms in it with their counts."""
    sizes, found = [], []
    for value in texts:
        words = terms(value.as_py())
        sizes.append(len(words))
        found.append(np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words)))
    row = np.repeat(np.arange(len(sizes)), sizes)
    term = np.concatenate([np.zeros(0, np.int64), *found])
    known = term >= 0
    pairs, counts = np.unique(row[known] << 32 | term[known], return_counts=True)
    starts = pa.array(np.searchsorted(pairs, np.arange(len(sizes) + 1) << 32), pa.int32())
    lists = [pa.ListArray.from_arrays(starts, pa.array(x.astype(np.int32))) for x in (pairs & 0xFFFFFFFF, counts)]
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *lists], ["size", "terms", "counts"])


def best_of_lists(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) that hold the ``k`` highest sums above 0, with all ties at the end of the ranking.

    ``lists`` are pairs of documents, each once, and impacts above 0 in descending order.
    """
    lower, read, depth = np.zeros(n_docs, np.int64), [0] * len(lists), FIRST_READ
    while True:
        rest, passed = 0, np.zeros(n_docs, np.int64)
        for j, (docs, impacts) in enumerate(lists):
            end = min(read[j] + depth, len(docs))
            lower[docs[read[j] : end]] += impacts[read[j] : end]
            read[j] = end
            if end < len(docs):  # an unread document gets at most the next impact
                rest += impacts[end]
                passed[docs[:end]] += impacts[end]
        last = np.partition(lower, n_docs - k)[n_docs - k] if n_docs > k else 0
        upper = lower + rest - passed
        if not ((upper >= last) & (upper > lower)).any():
            found = np.flatnonzero((lower >= last) & (lower > 0))
            return found, lower[found]
        depth *= 4


def _search_segment(keys: pa.Array, sizes: np.ndarray, rows: np.ndarray, term: np.ndarray, count: np.ndarray,
                    queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> pa.Table:
    """The ``k`` best documents of one segment for each query: (query, key, score)."""
    norm = 10 + 90 * sizes * n_docs // max(n_terms, 1)
    impact = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * norm[rows]))
    order = np.lexsort((-impact, term))
    order = order[impact[order] > 0]
    rows, impact = rows[order], impact[order]
    ends = np.searchsorted(term[order], np.arange(len(weights) + 1))
    # Equal scores go by key, null last.
    place = np.empty(len(keys), np.int64)
    place[pa.compute.sort_indices(keys).to_numpy()] = np.arange(len(keys))
    found = [(np.zeros(0, np.int64),) * 3]
    for number, wanted in enumerate(queries):
        lists = [(rows[a:b], impact[a:b]) for a, b in zip(ends[wanted], ends[wanted + 1], strict=True) if b > a]
        if lists:
            docs, scores = best_of_lists(lists, len(keys), k)
            best = np.lexsort((place[docs], -scores))[:k]
            found.append((np.full(len(best), number), docs[best], scores[best]))
    query, docs, scores = (np.concatenate(c) for c in zip(*found, strict=True))
    return pa.table({"query": query, "key": keys.take(pa.array(docs)), "score": scores})


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, postings = [], 0
    for batch in batches:
        held.append(batch)
        postings += len(batch["terms"].flatten())
        if postings >= SEGMENT_POSTINGS:
            yield pa.Table.from_batches(held)
            held, postings = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _search_block(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """(query, key, score) of the best documents of every segment; ``query`` is a place in ``texts``."""
    context = docs.sparkSession.sparkContext
    wanted = [set(terms(text)) for text in texts]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*wanted)))}
    shared = context.broadcast(vocabulary)
    count = F.arrow_udf(lambda texts: _counts(texts, shared.value), "struct<size: bigint, terms: array<int>, counts: array<int>>")
    counted = stored(docs.select("key", count("text").alias("_c")).select("key", "_c.*"))
    n_docs, n_terms = counted.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # no more rows than query terms
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    plan = context.broadcast(([np.array(sorted(vocabulary[t] for t in w), np.int64) for w in wanted], weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = plan.value
        for part in _segments(batches):
            part = part.combine_chunks()
            if not part.num_rows:
                continue
            held = part["terms"].chunk(0)
            rows = np.repeat(np.arange(part.num_rows), np.diff(held.offsets.to_numpy()))
            term, count = (part[c].chunk(0).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            yield from _search_segment(part["key"].chunk(0), part["size"].to_numpy(), rows, term, count,
                                       queries, weights, n_docs, n_terms, k).to_batches()

    return counted.mapInArrow(search, f"query bigint, key {counted.schema['key'].dataType.simpleString()}, score bigint")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", query_key: str = "item_id", text: str = "text",
           query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` best documents for every row of ``queries``: (``query_key``, rank, ``key``, score).

    A term of the query adds to a document's score the more often the document holds
    it, the shorter the document is and the fewer documents hold the term.  Scores are
    whole numbers; only documents with a score above 0 rank, and equal scores go by
    ascending ``key``, null last.  Whole texts are read; null and empty texts hold no
    term and appear nowhere, neither do queries without a term.  Repeated rows of
    either table count as often as they occur.  Other columns are not used.

    Queries are searched in blocks of about ``query_bytes`` bytes of text, each in two passes
    over ``docs``: one over the texts, one over the counts of the block's terms.
    """
    ship_package(docs.sparkSession)
    queries = stored(queries.select(F.col(query_key).alias("id"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row")))
    size = queries.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_blocks = size // query_bytes + 1
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = None
    for block in range(n_blocks):
        block_of = F.pmod(F.xxhash64("row"), F.lit(n_blocks))
        texts = queries.where(block_of == block).select("row", "text").collect()
        names = docs.sparkSession.createDataFrame([(i, r.row) for i, r in enumerate(texts)], "query bigint, row bigint")
        best = _search_block(docs, [r.text for r in texts], k).join(F.broadcast(names), "query").drop("query")
        found = best if found is None else found.unionByName(best)
    ranked = found.withColumn("rank", F.row_number().over(
        Window.partitionBy("row").orderBy(F.desc("score"), F.col("key").asc_nulls_last()))).where(F.col("rank") <= k)
    return ranked.join(queries.select("row", "id"), "row").select(F.col("id").alias(query_key), "rank", F.col("key").alias(key), "score")
