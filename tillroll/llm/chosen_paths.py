"""Groups of similar documents by chosen paths through their minwise tokens.

Every document has a signature of minwise tokens.  A tree starts with all documents;
each of its nodes picks one or two places of the signature, and documents with the
same token there go on together.  Dissimilar documents part after a few steps, while
similar ones keep meeting in some tree.  Small nodes are compared in full, and enough
independent trees are grown to find a pair with the wanted chance.

In a node of near copies nearly all are alike.  So every node first compares its
members with one of them; what is thereby known to belong together is not compared
again, and only nodes in which many groups meet branch on.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import broadcast_if_small, stored, stored_table, with_row
from tillroll.llm.components import components
from tillroll.llm.near_copies import MIX, ngram_sets, word_hashes
from tillroll.session import ship_package

NGRAM = 4
SIMILARITY = 0.8
RECALL = 0.9995
PLACES = 64
STEPS = 12  # a node that many steps from the top is compared in full, whatever its size
SECOND = 0.5  # chance that a node picks a second place
FEW = 8  # members outside the largest group that are paired with all others one by one
VOLUME = 1_000_000  # n-grams of the members outside the largest group up to which a node is compared in one go


def trees_for(similarity: float, recall: float, steps: int = STEPS) -> int:
    """The trees it takes for a pair at ``similarity`` to meet in one node after ``steps`` steps with chance ``recall``."""
    chance = 1.0
    for _ in range(steps):
        same = similarity * chance
        chance = (1 - SECOND) * same + SECOND * (1 - (1 - same) ** 2)
    return math.ceil(math.log(1 - recall) / math.log(1 - chance)) if chance < 1 else 1


def _sketch(words: pa.Array, n: int) -> pa.Array:
    """Number of n-grams, two fingerprints of their set and the minwise tokens of each row."""
    grams, starts = ngram_sets(words, n)
    sizes = np.diff(starts)
    full, prints = np.flatnonzero(sizes), np.zeros((2, len(words)), np.uint64)
    tokens = np.zeros((len(full), PLACES), np.int32)
    if len(full):
        at = starts[:-1][full]
        prints[0, full] = np.add.reduceat(grams, at)
        prints[1, full] = np.add.reduceat((grams ^ (grams >> np.uint64(29))) * MIX, at)
        for place, step in enumerate(np.random.default_rng(11).integers(1 << 62, size=PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)):
            least = np.minimum.reduceat(grams * step, at)
            tokens[:, place] = (least ^ (least >> np.uint64(32))).astype(np.uint32).view(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *np.where(sizes > 0, PLACES, 0)]), pa.int32()), pa.array(tokens.ravel()))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *(pa.array(p.view(np.int64)) for p in prints), lists],
                                      ["size", "print_a", "print_b", "tokens"])


def _gram_lists(words: pa.Array, n: int) -> pa.Array:
    grams, starts = ngram_sets(words, n)
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(grams.view(np.int64)))


def _linked(left: pa.Array, right: pa.Array, similarity: float) -> pa.Array:
    """Whether the sorted sets of two lists are as similar as ``similarity``."""
    found = []
    for a, b in zip(left, right, strict=True):
        a, b = a.values.to_numpy(), b.values.to_numpy()
        both = len(np.intersect1d(a, b, assume_unique=True))
        found.append(both >= similarity * (len(a) + len(b) - both) - 1e-9)
    return pa.array(found, pa.bool_())


def _compare(rows: pa.Table, similarity: float) -> pa.Table:
    """Links (a, b) that join the groups among the rows of one node, each of which is compared with all of other groups."""
    rows = rows.combine_chunks().sort_by("size")
    nodes, sizes = (rows[c].to_numpy() for c in ("node", "size"))
    group = np.unique(rows["group"].to_numpy(), return_inverse=True)[1]
    grams = np.unique(rows["grams"].combine_chunks().flatten().to_numpy(), return_inverse=True)[1]
    starts, ends = np.cumsum(sizes) - sizes, np.searchsorted(sizes, sizes / similarity + 1e-9, "right")
    marked, found = np.zeros(len(grams) + 1, np.int64), []
    for i, end in enumerate(ends):
        if (group[i + 1 : end] != group[i]).any():
            own = grams[starts[i] : starts[i] + sizes[i]]
            marked[own] = 1
            stop = starts[end] if end < len(starts) else len(grams)
            shared = np.add.reduceat(marked[grams[starts[i + 1] : stop]], starts[i + 1 : end] - starts[i + 1])
            marked[own] = 0
            for j in np.flatnonzero(shared >= similarity * (sizes[i + 1 : end] + sizes[i] - shared) - 1e-9) + i + 1:
                if group[j] != group[i]:
                    found.append((nodes[i], nodes[j]))
                    group[group == group[j]] = group[i]
    return pa.table({name: pa.array([pair[k] for pair in found], pa.int64()) for k, name in enumerate("ab")})


def _branches(path: Column, tokens: Column) -> Column:
    """The nodes below ``path`` to which a document with these tokens goes."""
    draw = lambda i: F.xxhash64(path, F.lit(i))
    first = F.pmod(draw(0), F.lit(PLACES)).cast("int")
    second = F.pmod(first + 1 + F.pmod(draw(1), F.lit(PLACES - 1)), F.lit(PLACES)).cast("int")
    below = lambda place: F.xxhash64(path, place, F.element_at(tokens, place + 1))
    return F.when(F.pmod(draw(2), F.lit(1000)) < 1000 * SECOND, F.array(below(first), below(second))).otherwise(F.array(below(first)))


class _Search:
    """The texts of one search: ``docs`` (_node, _text), ``texts`` (node, size, tokens) with one row for each different set."""

    def __init__(self, docs: DataFrame, texts: DataFrame, n: int, similarity: float):
        self.docs, self.texts, self.n, self.similarity = docs, texts, n, similarity

    def sets(self, nodes: DataFrame) -> DataFrame:
        """(node, grams) of all different ``nodes``."""
        n, nodes = self.n, stored(nodes.select(F.col("node").alias("_node")).distinct())
        grams = F.arrow_udf(lambda words: _gram_lists(words, n), "array<bigint>")
        found = self.docs.join(broadcast_if_small(nodes), "_node").select(F.col("_node").alias("node"), grams(word_hashes(F.col("_text"))).alias("grams"))
        return stored_table(found, "ngrams")

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose full sets are similar.  Signatures and sizes rule out most others before any text is read."""
        similarity = self.similarity
        one = lambda side: self.texts.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"), F.col("tokens").alias(f"tokens_{side}"))
        same = F.aggregate(F.zip_with("tokens_a", "tokens_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
        least = similarity - 4 * math.sqrt(similarity * (1 - similarity) / PLACES)
        likely = stored(pairs.distinct().join(one("a"), "a").join(one("b"), "b").where(
            (F.least("size_a", "size_b") >= similarity * F.greatest("size_a", "size_b") - 1e-9) & (same >= least * PLACES)).select("a", "b"))
        sets = self.sets(likely.select(F.explode(F.array("a", "b")).alias("node")))
        linked = F.arrow_udf(lambda left, right: _linked(left, right, similarity), "boolean")
        side = lambda name: sets.select(F.col("node").alias(name), F.col("grams").alias(f"grams_{name}"))
        return stored(likely.join(side("a"), "a").join(side("b"), "b").where(linked("grams_a", "grams_b")).select("a", "b"))

    def links(self, members: DataFrame, few: int = FEW, volume: int = VOLUME) -> DataFrame:
        """Links (a, b) between groups that meet in a node; ``members`` (path, node, size, group) are those of the first nodes."""
        similarity = self.similarity
        pairs = members.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
        dense = None
        for step in range(1, STEPS + 1):
            order = F.struct("count", "group")
            nodes = members.groupBy("path", "group").agg(F.count(F.lit(1)).alias("count"), F.sum("size").alias("size")).groupBy("path").agg(
                (F.sum("count") - F.max("count")).alias("others"), (F.sum("size") - F.max_by("size", order)).alias("grams"),
                F.max_by("size", order).alias("most"), F.max_by("group", order).alias("largest")).where("others > 0")
            kind = F.when(F.col("others") <= few, "few").when((F.col("grams") <= volume) | (F.lit(step) == STEPS), "dense").otherwise("large")
            blocks = F.ceil(F.col("most") / volume).cast("int")
            members = stored(members.join(nodes.select("path", "largest", kind.alias("kind"), blocks.alias("blocks")), "path"))
            in_few = members.where("kind = 'few'")
            other = in_few.where("group <> largest").select("path", F.col("node").alias("a"), F.col("group").alias("group_a"))
            pairs = pairs.unionByName(in_few.join(other, "path").where(
                (F.col("group") != F.col("group_a")) & ((F.col("group") == F.col("largest")) | (F.col("node") < F.col("a")))).select("a", F.col("node").alias("b")))
            # The largest group is dealt over blocks; the other members go to each of them.
            block = F.when(F.col("group") == F.col("largest"), F.array(F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))).otherwise(
                F.sequence(F.lit(0), F.col("blocks") - 1))
            placed = members.where("kind = 'dense'").select("path", "node", "size", "group", F.explode(block).alias("block"))
            dense = placed if dense is None else dense.unionByName(placed)
            large = members.where("kind = 'large'")
            if large.isEmpty():
                break
            members = large.join(self.texts.select("node", "tokens"), "node").select(
                "node", "size", "group", F.explode(_branches(F.col("path"), F.col("tokens"))).alias("path"))
        compared = dense.join(self.sets(dense), "node").groupBy("path", "block").applyInArrow(
            lambda rows: _compare(rows.select(["node", "size", "group", "grams"]), similarity), "a bigint, b bigint")
        return self.confirmed(pairs).unionByName(stored(compared))


def _grouped(members: DataFrame, links: DataFrame) -> DataFrame:
    return members.join(components(links), "node", "left").withColumn("group", F.coalesce("root", "node")).drop("root")


def group_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = NGRAM, similarity: float = SIMILARITY,
                  recall: float = RECALL, few: int = FEW, volume: int = VOLUME) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to every row of ``docs``.

    Two documents are linked when the sets of ``n`` successive words (4) they hold have a Jaccard
    similarity of ``similarity`` (0.8) or more.  ``component_id`` is the smallest ``key``
    that links lead to, null only if all are null, and ``kept`` marks rows with that
    key.  Words are runs without white space, A-Z count as a-z.  A text of fewer than
    ``n`` words has one n-gram, all its words; null, empty and blank texts have none and
    are linked with nothing.  Rows repeated whole are linked like other copies.  A pair at
    that very similarity is found with a chance of about ``recall`` and confirmed on the full sets.
    ``few`` and ``volume`` say which nodes are compared in full, and change no result.
    Columns of ``docs`` named like a result are replaced; an empty table gives an empty
    result.  ``docs`` is read several times and must be files or a stored frame.
    """
    ship_package(docs.sparkSession)
    docs = with_row(docs.drop("n_shingles", "component_id", "kept"), "_node")
    lower = F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts_only = docs.select("_node", lower.alias("_text"))
    sketch = F.arrow_udf(lambda words: _sketch(words, n), "struct<size bigint, print_a bigint, print_b bigint, tokens array<int>>")
    sketches = stored(docs.select("_node", F.col(key).alias("_key"), sketch(word_hashes(lower)).alias("_s")).select("_node", "_key", "_s.*"))
    alike = ["size", "print_a", "print_b"]
    texts = stored(sketches.where("size > 0").groupBy(*alike).agg(
        F.min("_node").alias("node"), F.min("_key").alias("key"), F.first("tokens").alias("tokens")))

    search = _Search(texts_only, texts, n, similarity)
    roots = F.explode(F.sequence(F.lit(1), F.lit(trees_for(similarity, recall))))
    members = texts.select("node", "size", "tokens", roots.alias("tree")).select("node", "size", F.explode(_branches(F.col("tree"), F.col("tokens"))).alias("path"))
    firsts = members.groupBy("path").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(members.join(firsts.drop("n"), "path"))
    links = search.confirmed(members.where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b")))
    links = links.unionByName(search.links(_grouped(members.drop("first"), links), few, volume))

    found = _grouped(texts, links)
    ids = found.groupBy("group").agg(F.min("key").alias("component_id"))
    found = stored(found.join(ids, "group").select(*alike, "component_id"))
    marks = sketches.join(found, alike, "left").select(
        "_node", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("_key")).alias("component_id"))
    return docs.join(broadcast_if_small(stored(marks)), "_node").withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))).drop("_node")
