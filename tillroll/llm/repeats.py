"""Passages that an earlier document has already, removed byte by byte.

A string of 50 bytes is a repeat if it also starts in a document with a smaller id.
Every such string holds a seed, the least of its hashed 20-byte stretches, and equal
strings hold equal seeds.  So seeds that two documents share show where to look, and
the suffixes around one seed form a bucket that is sorted by itself, with a
difference cover for long ties (``suffix_blocks``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import broadcast_if_small, stored, with_row
from tillroll.llm.suffix_blocks import classes, words_at
from tillroll.session import ship_package

LENGTH = 50
SEED = 20
SLICE_BYTES = 1 << 19  # text that is hashed at a time, in about 50 times its room
PART_BYTES = 16 << 20  # text whose seeds a task holds at a time
BUCKET_BYTES = 8 << 20  # text for each bucket of seeds
PASSAGE_BYTES = 1 << 20  # text for each bucket of passages, which are sorted at every place
NARROW_ROWS = 500_000  # row numbers with a few ranges each that are broadcast at most
NO_ID = np.iinfo(np.int64).max


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def _cut(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """First and end row of consecutive rows with at most ``size`` bytes of text; a longer row stands alone."""
    first = 0
    while first < len(offsets) - 1:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, end
        first = end


def _by_parts(send: Callable[[pa.RecordBatch, int], Iterator[pa.RecordBatch]], buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Run ``send`` on parts of ``PART_BYTES``: a batch has a fixed number of rows, however long their texts are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in _cut(_offsets(batch["text"]), PART_BYTES):
                yield from send(batch.slice(first, end - first), buckets)
    return run


def seeds(text: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """The seeds of texts end to end: ``row``, ``hash``, and the first and last start of a string with that seed."""
    width = LENGTH - SEED + 1
    count = len(text) - LENGTH + 1
    if count <= 0:
        return {k: np.zeros(0, t) for k, t in (("row", np.int64), ("hash", np.uint64), ("first", np.int64), ("last", np.int64))}
    words = words_at(text)
    hashes = words[: len(text) - SEED + 1] * np.uint64(0x9E3779B97F4A7C15)
    for at in (8, SEED - 8):
        hashes ^= hashes >> np.uint64(32)
        hashes = (hashes ^ words[at : at + len(hashes)]) * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes ^= hashes >> np.uint64(29)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:count], least[width - size : width - size + count])
    seed = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # Strings stay inside their row; those with the same seed follow one another.
    sizes = np.diff(starts)
    usable = np.zeros(count + 1, np.int64)
    long = sizes >= LENGTH
    np.add.at(usable, starts[:-1][long], 1)
    np.add.at(usable, starts[1:][long] - LENGTH + 1, -1)
    usable = np.cumsum(usable)[:count] > 0
    begins = np.flatnonzero(usable & np.r_[True, (seed[1:] != seed[:-1]) | ~usable[:-1]])
    ends = np.flatnonzero(usable & np.r_[(seed[1:] != seed[:-1]) | ~usable[1:], True])
    row = np.searchsorted(starts, begins, "right") - 1
    return {"row": row, "hash": hashes[seed[begins]], "first": begins - starts[row], "last": ends - starts[row]}


def _all_seeds(texts: pa.Array, chosen: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> dict[str, np.ndarray]:
    """The seeds of all texts, or those that ``chosen`` marks by their row and first start."""
    offsets, data, parts = _offsets(texts), np.frombuffer(texts.buffers()[2] or b"", np.uint8), []
    for begin, end in _cut(offsets, SLICE_BYTES):
        part = seeds(data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin])
        part["row"] += begin
        if chosen:
            taken = chosen(part["row"], part["first"])
            part = {k: v[taken] for k, v in part.items()}
        parts.append({k: v if k == "hash" else v.astype(np.int32) for k, v in part.items()})
    return {k: np.concatenate([p.pop(k) for p in parts]) for k in ("row", "hash", "first", "last")}


def _twice(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their hash, and whether another row has the same hash."""
    order = np.lexsort((rows, hashes))
    begin = np.flatnonzero(np.r_[True, np.diff(hashes[order]) != 0]) if len(order) else np.zeros(0, int)
    size = np.diff(np.r_[begin, len(order)])
    several = rows[order[begin]] != rows[order[begin + size - 1]]
    return order, np.repeat(several, size)


def _pack(values: np.ndarray, low: int = 0) -> bytes:
    """The bytes of all values from byte ``low`` on, those of one rank side by side, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)[:, low:].T.tobytes()


def _unpack(packed: pa.ChunkedArray, kind: type, low: int = 0) -> np.ndarray:
    width = np.dtype(kind).itemsize
    parts = [np.zeros(0, kind)]
    for one in packed.to_pylist():
        planes = np.zeros((len(one) // (width - low), width), np.uint8)
        planes[:, low:] = np.frombuffer(one, np.uint8).reshape(width - low, -1).T
        parts.append(planes.view(kind).ravel())
    return np.concatenate(parts)


def _joined(row: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges in order, those of one row that follow one another as one."""
    new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (first[1:] != last[:-1] + 1)][: len(row)])
    return row[new], first[new], last[np.r_[new[1:], len(row)][: len(new)] - 1]


def _send_seeds(batch: pa.RecordBatch, buckets: int) -> Iterator[pa.RecordBatch]:
    """Seeds by bucket.  What this part shows to be shared is settled here; one row sends it on for other parts.

    A seed that only one row has is sent with all its places, as another part may have it too.
    """
    found, ids = _all_seeds(batch["text"]), batch["_row"].to_numpy()
    order, several = _twice(found["hash"], found["row"])
    once = np.r_[True, np.diff(found["hash"][order]) != 0][: len(order)]
    here = np.sort(order[several])
    ranges = _joined(*(found[k][here] for k in ("row", "first", "last")))
    chosen = np.sort(order[~several | once])
    single = tuple(found[k][chosen] for k in ("row", "first", "last"))
    for settled, (row, first, last), hashes in ((True, ranges, None), (False, single, found["hash"][chosen])):
        bucket = row % buckets if settled else (hashes % np.uint64(buckets)).astype(np.int64)
        by_bucket = np.argsort(bucket, kind="stable")
        at = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1))
        pieces = {i: by_bucket[a:b] for i, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)) if a < b}
        yield pa.record_batch({
            "bucket": pa.array(list(pieces), pa.int64()), "settled": pa.array([settled] * len(pieces), pa.bool_()),
            # The upper five bytes tell seeds of one bucket apart well enough to know where to look.
            "hashes": pa.array([b"" if settled else _pack(hashes[p], 3) for p in pieces.values()], pa.binary()),
            "rows": pa.array([_pack(ids[row[p]]) for p in pieces.values()], pa.binary()),
            "firsts": pa.array([_pack(first[p].astype(np.int32)) for p in pieces.values()], pa.binary()),
            "sizes": pa.array([_pack((last - first)[p].astype(np.int32)) for p in pieces.values()], pa.binary()),
        })


def _shared_seeds(table: pa.Table) -> pa.Table:
    """(_row, first, last) of the seeds in one bucket that several documents have."""
    parts = []
    for settled in (True, False):
        part = table.filter(pa.compute.equal(table["settled"], settled))
        row, first, size = _unpack(part["rows"], np.int64), _unpack(part["firsts"], np.int32), _unpack(part["sizes"], np.int32)
        chosen = slice(None)
        if not settled:
            order, several = _twice(_unpack(part["hashes"], np.uint64, 3), row)
            chosen = order[several]
        parts.append(pa.table({"_row": row[chosen], "first": first[chosen], "last": (first + size)[chosen]}))
    return pa.concat_tables(parts)


def _merge(firsts: np.ndarray, lasts: np.ndarray) -> list[int]:
    """Ranges from a first to before a last place; those that touch or overlap as one, in a flat list."""
    order = np.argsort(firsts, kind="stable")
    firsts, reach = firsts[order], np.maximum.accumulate(lasts[order])
    new = np.flatnonzero(np.r_[True, firsts[1:] > reach[:-1]])
    return np.stack([firsts[new], reach[np.r_[new[1:] - 1, len(reach) - 1]]], 1).ravel()


def _send_passages(batch: pa.RecordBatch, buckets: int) -> Iterator[pa.RecordBatch]:
    """The text around every shared seed, by bucket of the seed.

    Where an earlier document of this part has the same text around the seed, all its
    strings are repeats; only the seed's place is sent then.
    """
    ids, rows = batch["_id"].to_numpy(), batch["_row"].to_numpy()
    wide = np.int64(1) << 32
    spans = batch["spans"]
    edges = np.repeat(np.arange(len(batch)), np.diff(spans.offsets.to_numpy())) * wide + spans.flatten().to_numpy()
    found = _all_seeds(batch["text"], lambda row, first: np.searchsorted(edges, row * wide + first, "right") % 2 == 1)
    row, hashes, first, last = (found[k] for k in ("row", "hash", "first", "last"))
    offsets = _offsets(batch["text"])
    data = np.frombuffer(batch["text"].buffers()[2] or b"", np.uint8)
    size = last - first + LENGTH
    ends = np.cumsum(size)
    taken = np.empty(int(size.sum()), np.uint8)
    for some in range(0, len(row), 20_000):  # positions take eight times the room of the text
        part = slice(some, some + 20_000)
        begin, end = ends[part][0] - size[part][0], ends[part][-1]
        taken[begin:end] = data[np.arange(begin, end) + np.repeat(offsets[row[part]] + first[part] - (ends - size)[part], size[part])]
    texts = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(np.r_[0, ends].astype(np.int32)), pa.py_buffer(taken)])
    code = texts.dictionary_encode().indices.to_numpy()
    earliest = np.full(int(code.max(initial=-1)) + 1, NO_ID)
    np.minimum.at(earliest, code, ids[row])
    settled = ids[row] > earliest[code]
    ranges = _joined(row[settled], first[settled], last[settled])
    others = row[~settled], first[~settled], last[~settled]
    sent = texts.filter(pa.array(~settled))
    for (owner, a, b), bucket, passage in (
        (ranges, ranges[0].astype(np.int64) % buckets, pa.nulls(len(ranges[0]), pa.binary())),
        (others, (hashes[~settled] % np.uint64(buckets)).astype(np.int64), sent),
    ):
        yield pa.record_batch({
            "bucket": pa.array(bucket), "_row": pa.array(rows[owner]), "_id": pa.array(ids[owner]),
            "first": pa.array(a.astype(np.int32)), "last": pa.array(b.astype(np.int32)), "passage": passage})


def _repeats(table: pa.Table) -> pa.Table:
    """(_row, first, last) ranges of starts in one bucket whose strings also start in an earlier document."""
    settled = table.filter(table["passage"].is_null())
    rest = table.filter(table["passage"].is_valid()).combine_chunks()
    out = [settled.select(["_row", "first", "last"])]
    if len(rest):
        coded = rest["passage"].chunk(0).dictionary_encode()
        code, passages = coded.indices.to_numpy(), coded.dictionary
        offsets = np.frombuffer(passages.buffers()[1], np.int32)[: len(passages) + 1].astype(np.int64)
        text = np.concatenate([np.frombuffer(passages.buffers()[2], np.uint8)[: offsets[-1]], np.zeros(LENGTH + 32, np.uint8)])
        ids, count = rest["_id"].to_numpy(), np.diff(offsets) - LENGTH + 1
        earliest = np.full(len(passages), NO_ID)
        np.minimum.at(earliest, code, ids)
        begin = np.cumsum(count) - count
        starts = np.arange(count.sum()) + np.repeat(offsets[:-1] - begin, count)
        group = classes(text, starts, LENGTH)
        least = np.full(int(group.max()) + 1, NO_ID)
        np.minimum.at(least, group, np.repeat(earliest, count))
        # Every passage's starts, for each row that has it.
        many = count[code]
        base = np.cumsum(many) - many
        place = np.arange(many.sum()) - np.repeat(base, many)
        again = least[group[place + np.repeat(begin[code], many)]] < np.repeat(ids, many)
        edge = np.zeros(len(again) + 1, bool)
        edge[np.r_[base, len(again)]] = True
        opens = np.flatnonzero(again & (edge[:-1] | ~np.r_[False, again[:-1]]))
        closes = np.flatnonzero(again & (edge[1:] | ~np.r_[again[1:], False]))
        owner = np.searchsorted(base, opens, "right") - 1
        first = rest["first"].to_numpy()[owner]
        out.append(pa.table({"_row": rest["_row"].to_numpy()[owner], "first": (first + place[opens]).astype(np.int32), "last": (first + place[closes]).astype(np.int32)}))
    return pa.concat_tables(out)


def mark_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``cuts`` and ``kept`` to every row of ``docs``.

    ``cuts`` is a flat array of byte positions, the begin and the end of each run of bytes
    that lie in a string of ``LENGTH`` bytes which also starts in a row with a smaller
    ``key`` (an integer; null comes last).  ``kept`` holds the other bytes.  Texts are
    UTF-8, null counts as empty, and strings never reach over the end of a text.  Rows
    that share a ``key`` do not cut each other.  Columns of ``docs`` named like a result
    are replaced.  ``docs`` is read several times and must be files or a stored frame.
    """
    ship_package(docs.sparkSession)
    docs = with_row(docs.drop("cuts", "kept"))
    texts = docs.select("_row", F.coalesce(F.col(key).cast("bigint"), F.lit(int(NO_ID))).alias("_id"), F.coalesce(text, F.lit("")).alias("text"))
    total = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    buckets, passage_buckets = (max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // size) for size in (BUCKET_BYTES, PASSAGE_BYTES))

    def merged(extra: int):
        """The union of ranges of starts, each ending ``extra`` bytes after its last start."""
        def merge(firsts: pa.Array, lasts: pa.Array) -> pa.Array:
            at = firsts.offsets.to_numpy() - firsts.offsets[0].as_py()
            a, b = firsts.flatten().to_numpy(), lasts.flatten().to_numpy() + extra
            return pa.array([_merge(a[i:j], b[i:j]) for i, j in zip(at[:-1], at[1:], strict=True)], pa.list_(pa.int32()))
        return F.arrow_udf(merge, "array<int>")

    ranges = lambda found, extra: stored(found.groupBy("_row").agg(F.collect_list("first").alias("a"), F.collect_list("last").alias("b"))
                                         .select("_row", merged(extra)("a", "b").alias("spans")))
    sent = texts.select("_row", "text").mapInArrow(
        _by_parts(_send_seeds, buckets), "bucket bigint, settled boolean, hashes binary, rows binary, firsts binary, sizes binary")
    shared = ranges(sent.groupBy("bucket").applyInArrow(_shared_seeds, "_row bigint, first int, last int"), 1)
    passages = texts.join(broadcast_if_small(shared, NARROW_ROWS), "_row").select("_row", "_id", "text", "spans").mapInArrow(
        _by_parts(_send_passages, passage_buckets), "bucket bigint, _row bigint, _id bigint, first int, last int, passage binary")
    cuts = ranges(passages.groupBy("bucket").applyInArrow(_repeats, "_row bigint, first int, last int"), LENGTH)

    @F.arrow_udf("binary")
    def rest(values: pa.Array, cuts: pa.Array) -> pa.Array:
        kept = []
        for value, cut in zip(values, cuts, strict=True):
            data, edges = (value.as_py() or "").encode(), [0, *(cut.as_py() or []), None]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        return pa.array(kept, pa.binary())

    found = docs.join(broadcast_if_small(cuts.withColumnRenamed("spans", "cuts"), NARROW_ROWS), "_row", "left").drop("_row")
    return found.withColumn("cuts", F.coalesce("cuts", F.array().cast("array<int>"))).withColumn("kept", rest(F.col(text), F.col("cuts")))
