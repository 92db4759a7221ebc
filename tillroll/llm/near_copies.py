"""Documents that share most of their word n-grams, found by MinHash banding.

A document's set of n-grams is reduced to bands of minimum hashes.  Documents that
agree in a band are candidates; the full sets of n-grams decide.  Equal sets count
as one until the end, and a class of similar texts is compared inside its own
blocks, so no table of all pairs ever exists.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import SPACE, broadcast_if_small, stored, with_row
from tillroll.llm.components import components
from tillroll.session import ship_package

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.9995
BLOCK_NGRAMS = 1_000_000  # n-grams in one block of a class
MIX = np.uint64(0x9E3779B97F4A7C15)


def bands_and_rows(similarity: float, recall: float, stray: float = 0.15) -> tuple[int, int]:
    """The fewest hashes by which a pair at ``similarity`` shares a band with chance ``recall``.

    A pair at half that similarity shares one with chance ``stray`` at most.
    """
    for rows in range(1, 33):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows))) if similarity < 1 else 1
        if 1 - (1 - (similarity / 2) ** rows) ** bands <= stray:
            return bands, rows
    raise ValueError("no number of bands meets the recall")


def word_hashes(text: Column) -> Column:
    """Hashes of the words, runs without white space; an empty array for a text without any."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[^{SPACE}]+"), F.lit(0))
    return F.transform(words, lambda w: F.xxhash64(w))


def ngram_sets(words: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of all rows end to end, and where each row starts.

    A row with fewer than ``n`` words has one n-gram, all its words.
    """
    sets, starts = [], [0]
    offsets, values = words.offsets.to_numpy(), words.values.to_numpy().view(np.uint64)
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        width = min(n, b - a)
        grams = np.zeros(b - a - width + 1 if width else 0, np.uint64)
        for i in range(width):
            grams = (grams ^ values[a + i : a + i + len(grams)]) * MIX
            grams ^= grams >> np.uint64(29)
        sets.append(np.unique(grams))
        starts.append(starts[-1] + len(sets[-1]))
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.array(starts)


def _sketch(words: pa.Array, n: int, bands: int, rows: int) -> pa.Array:
    grams, starts = ngram_sets(words, n)
    full = np.flatnonzero(np.diff(starts))
    at = starts[:-1][full]
    keys, found = np.zeros((2, len(words)), np.uint64), np.zeros((len(words), bands), np.uint64)
    if len(full):
        keys[0, full] = np.add.reduceat(grams, at)
        keys[1, full] = np.add.reduceat((grams ^ (grams >> np.uint64(31))) * MIX, at)
        steps = np.random.default_rng(7).integers(1 << 62, size=(bands, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for band in range(bands):
            total = np.zeros(len(full), np.uint64)
            for step in steps[band]:
                total = (total ^ np.minimum.reduceat(grams * step, at)) * MIX
                total ^= total >> np.uint64(32)
            found[full, band] = total
    sizes = np.diff(starts)
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands, 0))]), pa.int32()),
                                     pa.array(found[full].ravel().view(np.int64)))
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), *(pa.array(k.view(np.int64)) for k in keys), lists], ["size", "key_a", "key_b", "bands"])


def _gram_lists(words: pa.Array, n: int) -> pa.Array:
    grams, starts = ngram_sets(words, n)
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(grams.view(np.int64)))


def _compare(rows: pa.Table, similarity: float) -> pa.Table:
    """Links among the rows of one pair of blocks: for each node its similar documents and the smallest node it is tied to."""
    rows = rows.combine_chunks()
    nodes, blocks, copies = (rows[c].to_numpy() for c in ("node", "block", "copies"))
    lists = rows["grams"].chunk(0)
    starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    ids = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
    bands = np.stack(rows["bands"].to_numpy())
    sets, sizes, across = np.split(ids, starts[1:-1]), np.diff(starts), rows["low"][0].as_py() != rows["high"][0].as_py()
    marked, links, root = np.zeros(ids.max() + 1, np.uint8), np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    for i in range(len(nodes) - 1):
        near = (bands[i + 1 :] == bands[i]).any(axis=1) & (sizes[i + 1 :] >= similarity * sizes[i]) & (sizes[i + 1 :] <= sizes[i] / similarity)
        if across:
            near &= blocks[i + 1 :] != blocks[i]
        others = np.flatnonzero(near) + i + 1
        if len(others):
            marked[sets[i]] = 1
            shared = np.add.reduceat(marked[np.concatenate([sets[j] for j in others])], np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
            marked[sets[i]] = 0
            linked = others[shared >= similarity * (sizes[others] + sizes[i] - shared) - 1e-9]
            links[i] += copies[linked].sum()
            links[linked] += copies[i]
            tied = np.unique(root[np.append(linked, i)])
            if len(tied) > 1:
                root[np.isin(root, tied)] = tied[0]
    first = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(first, root, nodes)
    return pa.table({"node": nodes, "root": first[root], "links": links})


def mark_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Add ``class_id``, ``class_row``, ``n_links`` and ``first`` to every row of ``docs``.

    Two documents are linked when the Jaccard similarity of their sets of ``n``
    successive words (5) is ``similarity`` (0.8) or more; a pair at that very similarity
    is compared with chance ``recall`` (0.9995), a closer one with a greater chance.  ``n_links`` counts a document's links,
    ``class_id`` is the smallest ``key`` among all documents that links lead to, and
    ``first`` marks one row of each class, one with that key.  ``class_row`` numbers that
    row and so tells apart classes whose smallest keys are equal or null.  A text of fewer than ``n`` words is compared
    as a whole; null, empty and blank texts have no links.  Repeated rows are linked
    like other copies.  Columns of ``docs`` named like a result are replaced.  ``docs``
    is read twice and must be files or a stored frame.
    """
    docs = with_row(docs.drop("class_id", "class_row", "n_links", "first"), "_node")
    return docs.join(broadcast_if_small(_marks(docs, key, text, **options)), "_node").drop("_node")


def without_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each class of similar ones, and all that are like no other, with the columns of ``docs``."""
    docs = with_row(docs, "_node")
    rest = stored(_marks(docs, key, text, **options).filter("not first").select("_node"))
    return docs.join(broadcast_if_small(rest), "_node", "left_anti").drop("_node")


def _marks(docs: DataFrame, key: str, text: str, n: int = NGRAM, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """(_node, class_id, class_row, n_links, first) for every row of ``docs``, which ``_node`` numbers."""
    ship_package(docs.sparkSession)
    bands, rows = bands_and_rows(similarity, recall)
    sketch = F.arrow_udf(lambda words: _sketch(words, n, bands, rows), "struct<size: bigint, key_a: bigint, key_b: bigint, bands: array<bigint>>")
    sketches = stored(docs.select("_node", F.col(key).alias("_key"), sketch(word_hashes(F.col(text))).alias("_s")).select("_node", "_key", "_s.*"))

    alike = ["size", "key_a", "key_b"]
    leader = F.struct(F.col("_key").isNull().alias("unnamed"), "_key", "_node")  # the least has the smallest key, if any
    texts = stored(sketches.filter("size > 0").groupBy(*alike).agg(
        F.min("_node").alias("node"), F.min(leader).alias("leader"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands")))
    in_band = texts.select("node", F.posexplode("bands").alias("band", "hash"))
    shared = in_band.groupBy("band", "hash").agg(F.min("node").alias("least"), F.count(F.lit(1)).alias("count")).filter("count > 1")
    groups = components(in_band.join(shared, ["band", "hash"]).select(F.col("node").alias("a"), F.col("least").alias("b")))
    groups = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())

    members = texts.join(groups, "node").select("node", "root", "size", "copies", "bands")
    volumes = members.groupBy("root").agg(F.ceil(F.sum("size") / BLOCK_NGRAMS).cast("int").alias("blocks"))
    members = stored(members.join(volumes, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    grams = F.arrow_udf(lambda words: _gram_lists(words, n), "array<bigint>")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = (
        docs.select("_node", F.col(text).alias("_text"))
        .join(broadcast_if_small(members), F.col("_node") == F.col("node"))
        .withColumn("grams", grams(word_hashes(F.col("_text"))))
        .select("root", "node", "block", "copies", "bands", "grams", other)
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    )
    compared = stored(placed.groupBy("root", "low", "high").applyInArrow(
        lambda rows: _compare(rows, similarity), "node bigint, root bigint, links bigint"))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    classes = components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))

    found = texts.join(links, "node", "left").join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    owners = found.groupBy("root").agg(F.min("leader").alias("first"))
    found = stored(found.join(owners, "root").select(
        *alike, F.col("first._key").alias("class_id"), F.col("first._node").alias("class_row"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")).filter("n_links > 0"))
    return stored(sketches.select("_node", "_key", *alike).join(broadcast_if_small(found), alike, "left").select(
        "_node", F.coalesce("class_id", "_key").alias("class_id"), F.coalesce("class_row", "_node").alias("class_row"),
        F.coalesce("n_links", F.lit(0)).alias("n_links")).withColumn("first", F.col("class_row") == F.col("_node")))
