"""A training mix whose sources hold chosen shares of the words.

Each source's documents form one long stream of words, packed into blocks of a
fixed length.  Every output shard draws its number of blocks per source from a
multinomial distribution; the draws of a source run through its blocks in a
pseudorandom permutation, pass after pass, and are joined to them by index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import SPACE, broadcast_if_small, running_total, stored, with_row

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 64
SHARD_BLOCKS = 1024
# Primes that step through a source's blocks; the second serves where the first divides their number.
STEPS = (1_000_003, 998_244_353)
TICKS = 4096


def word_count(text: Column) -> Column:
    """Number of words, runs without white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """Each source's share of all words: (source, source_size) -> the same with ``source_no`` and ``target``.

    Sources in the order of their names, null last, weigh ``weights`` in turn.  A
    target stops at ``repeats`` times its source's size and the others share the
    excess by weight.  Sorted by size per weight, the sources that stop come first,
    so running sums find the level at which the rest is shared.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("_room", "source_no")
    earlier, later = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("source_no"), F.lit(len(weights))).cast("int") + 1)
    return (
        sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("_weight", weight.cast("double"))
        .withColumn("_most", (repeats * F.col("source_size")).cast("double"))
        .withColumn("_room", F.col("_most") / F.col("_weight"))
        .withColumn("_level", (total - F.coalesce(F.sum("_most").over(earlier), F.lit(0.0))) / F.sum("_weight").over(later))
        .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_room"), F.struct("_room", "source_no", "_level")))
                    .over(Window.partitionBy())["_level"])
        .withColumn("target", F.least("_most", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_most"))))
        .select("source", "source_size", "source_no", "target")
    )


def _draws(sources: DataFrame, n_slots: int, seed: int) -> DataFrame:
    """One row per slot of the mix: ``slot``, ``source_no`` and ``block``.

    Slots draw their source independently, which makes each shard's counts
    multinomial.  Draws beyond a source's quota pass to sources that fell short,
    so that no block is used more often than its source's target allows.
    """
    ends = sources.withColumn("_end", F.sum("quota").over(Window.orderBy("source_no")))
    start, last = F.col("_end") - F.col("quota"), F.col("_end") - 1
    tick = lambda spot: F.floor(spot * TICKS / n_slots).cast("int")
    ranges = (
        ends.filter("quota > 0")
        .select("source_no", start.alias("_from"), F.col("_end"), F.explode(F.sequence(tick(start), tick(last))).alias("_tick"))
    )
    spots = (
        sources.sparkSession.range(n_slots).withColumnRenamed("id", "slot")
        .withColumn("_spot", F.pmod(F.xxhash64("slot", F.lit(seed)), F.lit(n_slots)))
        .withColumn("_tick", tick(F.col("_spot")))
    )
    drawn = spots.join(broadcast_if_small(stored(ranges)), "_tick").filter("_spot >= _from and _spot < _end")
    turns = stored(running_total(drawn.select("slot", "source_no"), "source_no", "slot", F.lit(1), "turn"))

    counts = turns.groupBy("source_no").agg(F.count(F.lit(1)).alias("drawn"))
    state = stored(sources.join(counts, "source_no", "left").na.fill(0, ["drawn"]).select(
        "source_no", "quota", "blocks", "drawn",
        F.greatest(F.col("drawn") - F.col("quota"), F.lit(0)).alias("over"),
        F.greatest(F.col("quota") - F.col("drawn"), F.lit(0)).alias("short"),
    ))
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    state = state.withColumns({f"{c}_before": F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("over", "short")})
    joined = turns.join(broadcast_if_small(stored(state)), "source_no")
    spare = joined.filter("turn >= quota").select("slot", (F.col("turn") - F.col("quota") + F.col("over_before")).alias("_n"))
    wanted = state.filter("short > 0").select(
        "source_no", "quota", "blocks", F.posexplode(F.sequence(F.lit(1), F.col("short"))).alias("_i", "_"),
        "short_before", "drawn",
    ).select("source_no", "blocks", (F.col("short_before") + F.col("_i")).alias("_n"), (F.col("drawn") + F.col("_i")).alias("turn"))
    slots = joined.filter("turn < quota").select("slot", "source_no", "blocks", "turn").unionByName(
        spare.join(wanted, "_n").select("slot", "source_no", "blocks", "turn"))

    blocks, turn = F.col("blocks"), F.col("turn")
    step = F.when(blocks % STEPS[0] == 0, F.lit(STEPS[1])).otherwise(F.lit(STEPS[0]))
    shift = F.pmod(F.xxhash64("source_no", F.floor(turn / blocks), F.lit(seed)), blocks)
    return slots.select("slot", "source_no", F.pmod((turn % blocks) * step + shift, blocks).alias("block"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS,
        shard_blocks: int = SHARD_BLOCKS, seed: int = 1, key: str = "doc_id") -> DataFrame:
    """The mixed corpus: one row per stretch of a document in a slot of the mix.

    Keeps the columns of ``docs`` (``text`` holds the stretch, with its white space)
    and adds ``shard``, ``slot``, ``source_size`` and ``target``.  Documents without
    words, null texts among them, have nothing to give and do not appear; a null source
    is a source of its own.  Rows repeated whole count as separate documents, an empty
    table gives an empty mix and columns named like an added one are replaced.  The
    same rows and seed give the same mix, however the rows are spread over files: documents
    are ordered by a hash of ``key``, source and text.  ``docs`` is read twice and must be files
    or a stored frame.
    """
    added = ("shard", "slot", "source_size", "target")
    columns = [c for c in docs.columns if c not in added]
    rows = with_row(docs.select(*columns))
    sized = stored(rows.select("_row", "source", F.xxhash64(key, "source", "text").alias("_print"), word_count(F.col("text")).alias("_size")).filter("_size > 0"))
    sizes = sized.groupBy("source").agg(F.sum("_size").alias("source_size"))
    blocks = F.ceil(F.col("source_size") / block_words)
    sources = stored(source_targets(sizes, weights, repeats).withColumn("blocks", blocks).withColumn(
        "quota", F.least(F.round(blocks * F.col("target") / F.col("source_size")).cast("bigint"), repeats * blocks)))
    n_slots = sources.agg(F.coalesce(F.sum("quota"), F.lit(0))).first()[0]
    few = broadcast_if_small(sources)
    placed = running_total(
        sized.join(few.select(F.col("source").alias("_source"), "source_no"), F.col("source").eqNullSafe(F.col("_source")))
        .select("_row", "_print", "source_no", "_size"), "source_no", "_row", F.col("_size"), "_start", "_print")

    first, end = F.floor(F.col("_start") / block_words), F.col("_start") + F.col("_size")
    pieces = placed.select("_row", "source_no", "_start", "_size",
                           F.explode(F.sequence(first, F.floor((end - 1) / block_words))).alias("block"))
    begin = F.greatest(F.col("block") * block_words - F.col("_start"), F.lit(0))
    stop = F.least((F.col("block") + 1) * block_words - F.col("_start"), F.col("_size"))
    pieces = pieces.select("_row", "source_no", "block", begin.cast("int").alias("_from"), (stop - begin).cast("int").alias("_words"))
    uses = (
        pieces.join(_draws(sources, max(n_slots, 1), seed), ["source_no", "block"])
        .groupBy("_row", "source_no").agg(F.sort_array(F.collect_list(F.struct("slot", "_from", "_words"))).alias("_uses"))
    )
    # Words with the white space after them; the first also keeps the white space before it.
    words = F.regexp_extract_all(F.col("text"), F.lit(f"(?:^[{SPACE}]+)?[^{SPACE}]+[{SPACE}]*"), F.lit(0))
    return (
        rows.join(uses, "_row").withColumn("_all", words)
        .select("*", F.explode("_uses").alias("_use"))
        .withColumn("text", F.array_join(F.slice("_all", F.col("_use._from") + 1, F.col("_use._words")), ""))
        .join(few.select("source_no", "source_size", "target"), "source_no")
        .select(*columns, F.floor(F.col("_use.slot") / shard_blocks).alias("shard"), F.col("_use.slot").alias("slot"),
                "source_size", "target")
    )
