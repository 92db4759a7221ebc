"""Alignment of the tokens that two tokenizers make of the same texts.

Where tokens of both end at the same byte, they close a group.  A long document is
cut into byte ranges, and each range gives a fragment: the tokens up to the first
common end, the groups closed after it, and the tokens left open at its end.
Joining two neighbouring fragments gives a fragment again, in any order of joining,
so fragments of one document are put together in a tree of small steps.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.byte_pairs import byte_pair_encoder
from tillroll.llm.common import stored, with_row
from tillroll.llm.pieces import MARK
from tillroll.llm.word_cache import WordCache
from tillroll.session import ship_package

RANGE_CHARS = 1 << 15
FAN_IN = 16
WORDS_KEPT = 150_000  # words whose alignment a Python worker remembers at least
TEXTS_AT_ONCE, RANGES_AT_ONCE = 256, 32  # whose tokens a task holds; they take several times the room of the text
COUNTS_SENT = 1_000_000  # rows of pair counts that every executor may hold
# Both tokenizers always part a text between a visible character and a following space or line feed.
WORDS = re.compile(r"\s*\S+(?:[^\S \n]\s*(?:\S+|\Z))*|\s+")
PART = re.compile(r"(?<=\S)[ \n]")

LINKS = "array<struct<pair bigint, times bigint>>"
FRAGMENT = "head_a string, head_b string, closes boolean, groups string, tail_a string, tail_b string"


class Fragment(NamedTuple):
    """What a byte range holds; ids are in decimal, joined by commas, groups are ``ids|ids``, joined by semicolons.

    ``head`` and ``tail`` are the open ends, (ids of the first tokenizer, ids of the second).
    """

    head: tuple[str, str] = ("", "")
    closes: bool = False  # whether any tokens of both end together
    groups: str = ""
    tail: tuple[str, str] = ("", "")


def _joined(sign: str, *parts: str) -> str:
    return sign.join(filter(None, parts))


def join(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges; associative, with ``Fragment()`` as its neutral element."""
    both = lambda x, y: (_joined(",", x[0], y[0]), _joined(",", x[1], y[1]))
    if not left.closes:
        return right._replace(head=both(left.head, right.head))
    if not right.closes:
        return left._replace(tail=both(left.tail, right.head))
    middle = both(left.tail, right.head)
    return Fragment(left.head, True, _joined(";", left.groups, "|".join(middle) if any(middle) else "", right.groups), right.tail)


def whole(fragment: Fragment) -> str:
    """All groups of a complete text."""
    return join(join(Fragment(closes=True), fragment), Fragment(closes=True)).groups


def fragment_of(a: list[int], a_ends: list[int], b: list[int], b_ends: list[int]) -> tuple[Fragment, list[int]]:
    """The fragment of tokens with the given ends, and the pairs of tokens that end together, as a * 2**32 + b."""
    at_b = {end: j for j, end in enumerate(b_ends)}
    cuts = [(i, at_b[end]) for i, end in enumerate(a_ends) if end in at_b]
    text = lambda i, j, k, m: (",".join(map(str, a[i:k])), ",".join(map(str, b[j:m])))
    if not cuts:
        return Fragment(text(0, 0, len(a), len(b))), []
    starts = [(0, 0), *((i + 1, j + 1) for i, j in cuts)]
    parts = [text(*start, i + 1, j + 1) for start, (i, j) in zip(starts[:-1], cuts, strict=True)]
    tail = text(*starts[-1], len(a), len(b))
    return Fragment(parts[0], True, ";".join(map("|".join, parts[1:])), tail), [a[i] << 32 | b[j] for i, j in cuts]


class Aligner:
    """Encodes words with both tokenizers and remembers what it found for the latest ones."""

    def __init__(self, definition: str, model: bytes):
        self.encoder, self.a_bytes = byte_pair_encoder(definition)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [(self.library.id_to_piece(i), self.library.is_byte(i)) for i in range(self.library.get_piece_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if is_byte else piece.replace(MARK, " ").encode() for piece, is_byte in pieces]
        self.skipped = len(self.library.encode("\n"))
        self.words = WordCache(self._word, WORDS_KEPT)

    def tokens(self, word: str) -> tuple[list[int], list[int], list[int], list[int]]:
        """The word's ids and their byte ends, of both tokenizers; nothing if their bytes are not those of the word."""
        a = self.encoder.encode_ordinary(word)
        b = self.library.encode("\n" + word)[self.skipped :]  # after a line feed a word stands as in the middle of a text
        parts_a, parts_b = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if b"".join(parts_a) != b"".join(parts_b) or b"".join(parts_a) != word.encode():
            return [], [], [], []
        return a, list(accumulate(map(len, parts_a))), b, list(accumulate(map(len, parts_b)))

    def _word(self, word: str) -> tuple[str, bytes, int]:
        """The word's groups, its links, and its numbers of tokens (of the second tokenizer times 2**32).

        Gives what ``fragment_of`` would, in one pass; most of the time goes into words met for the first time.
        """
        a, b = self.encoder.encode_ordinary(word), self.library.encode("\n" + word)[self.skipped :]
        parts_a, parts_b = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if b"".join(parts_a) != b"".join(parts_b):
            return "", b"", 0
        groups, links, from_a, from_b, j, ahead = [], array("q"), 0, 0, 0, 0
        for i, part in enumerate(parts_a):
            ahead += len(part)  # bytes of the first tokenizer's tokens beyond those of the second's
            while ahead > 0:
                ahead -= len(parts_b[j])
                j += 1
            if not ahead:
                groups.append(f"{a[i]}|{b[from_b]}" if i == from_a and j == from_b + 1 else
                              ",".join(map(str, a[from_a : i + 1])) + "|" + ",".join(map(str, b[from_b:j])))
                links.append(a[i] << 32 | b[j - 1])
                from_a, from_b = i + 1, j
        return ";".join(groups), links.tobytes(), len(a) | len(b) << 32


@lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    """One aligner for each Python worker."""
    return Aligner(definition, model)


def _lists(links: list[bytes]) -> pa.Array:
    """Different pairs of each document with the number of times they occur."""
    found = [np.unique(np.frombuffer(part, np.int64), return_counts=True) for part in links]
    starts = pa.array(np.cumsum([0, *(len(pairs) for pairs, _ in found)]), pa.int32())
    pairs, times = (np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i in (0, 1))
    return pa.ListArray.from_arrays(starts, pa.StructArray.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "times"]))


def in_parts(batches: Iterable[pa.RecordBatch], size: int, keep: list[str], found: Callable[[pa.RecordBatch], pa.StructArray]) -> Iterator[pa.RecordBatch]:
    """The columns ``keep`` and what is ``found`` for every row, ``size`` rows at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, size):
            part = batch.slice(first, size)
            new = found(part)
            yield pa.RecordBatch.from_arrays([*map(part.column, keep), *new.flatten()], [*keep, *(field.name for field in new.type)])


def _align_short(texts: pa.Array, words: WordCache) -> pa.StructArray:
    groups, links, sizes = [], [], []
    for value in texts:
        text = value.as_py()
        found = list(map(words.__getitem__, WORDS.findall(" " + text))) if text else []
        parts, pairs, counts = zip(*found, strict=True) if found and all(part for part, _, _ in found) else ((), (), ())
        groups.append(";".join(parts))
        links.append(b"".join(pairs))
        sizes.append(sum(counts))
    sizes = np.array(sizes, np.int64)
    return pa.StructArray.from_arrays([pa.array(groups, pa.string()), pa.array(sizes & 0xFFFFFFFF), pa.array(sizes >> 32), _lists(links)],
                                      ["groups", "n_a", "n_b", "links"])


def ranges(text: str, size: int) -> list[dict]:
    """Ranges of ``size`` characters of a space and ``text``, each with the whole words at its ends.

    ``skip`` and ``take`` are the bytes before the range, and in it.  A word that
    covers a whole range is left in one piece.
    """
    text, found, start, first = " " + text, [], 0, 0
    while start < len(text):
        end = min(start + size, len(text))
        stop = match.start() if (match := PART.search(text, end)) else len(text)
        word = max((m.start() for m in PART.finditer(text, start + 1, end)), default=None)
        end = stop if word is None else end
        found.append({"no": len(found), "text": text[first:stop], "skip": len(text[first:start].encode()), "take": len(text[start:end].encode())})
        start, first = end, stop if end == stop else word
    return found


def align_range(text: str, skip: int, take: int, tool: Aligner) -> tuple[Fragment, bytes, int, int, bool]:
    """The fragment of the tokens that end in a range, their links and numbers, and whether all words could be aligned.

    Only the words at the ends of the range can be cut by it.
    """
    words, end = WORDS.findall(text), skip + take

    def part(word: str, at: int) -> tuple[Fragment, bytes, int, int, bool]:
        def inside(ids: list[int], ends: list[int]) -> tuple[list[int], list[int]]:
            kept = [k for k, to in enumerate(ends) if skip < at + to <= end]
            return [ids[k] for k in kept], [ends[k] for k in kept]

        all_a, all_a_ends, all_b, all_b_ends = tool.tokens(word)
        (a, a_ends), (b, b_ends) = inside(all_a, all_a_ends), inside(all_b, all_b_ends)
        fragment, links = fragment_of(a, a_ends, b, b_ends)
        return fragment, np.array(links, np.int64).tobytes(), len(a), len(b), bool(all_a)

    size = len(text.encode())
    first = [part(words.pop(0), 0)] if skip else []
    last = [part(words[-1], size - len(words.pop().encode()))] if words and size > end else []
    known = [tool.words[word] for word in words]
    n = sum(count for _, _, count in known)
    middle = (Fragment(closes=True, groups=";".join(groups for groups, _, _ in known)), b"".join(links for _, links, _ in known),
              n & 0xFFFFFFFF, n >> 32, all(groups for groups, _, _ in known))
    fragments, links, n_a, n_b, right = zip(*first, *([middle] if known else []), *last, strict=True)
    return reduce(join, fragments), b"".join(links), sum(n_a), sum(n_b), all(right)


def _flat(fragment: Fragment) -> dict:
    (head_a, head_b), closes, groups, (tail_a, tail_b) = fragment
    return {"head_a": head_a, "head_b": head_b, "closes": closes, "groups": groups, "tail_a": tail_a, "tail_b": tail_b}


def _join_rows(rows: pa.Table) -> pa.Table:
    """One row for up to ``FAN_IN`` neighbouring ranges of one document."""
    rows = sorted(rows.to_pylist(), key=lambda r: r["no"])
    parts = (Fragment((r["head_a"], r["head_b"]), r["closes"], r["groups"], (r["tail_a"], r["tail_b"])) for r in rows)
    return pa.Table.from_pylist([{"row": rows[0]["row"], "no": rows[0]["no"] // FAN_IN} | _flat(reduce(join, parts))])


def _align_long(docs: DataFrame, tool: Callable[[], Aligner], size: int) -> DataFrame:
    """(row, groups, n_a, n_b, links) of documents that are cut into ranges."""
    cut_type = pa.list_(pa.struct([("no", pa.int32()), ("text", pa.string()), ("skip", pa.int32()), ("take", pa.int32())]))
    cut = F.arrow_udf(lambda texts: pa.array([ranges(text.as_py(), size) for text in texts], cut_type),
                      "array<struct<no int, text string, skip int, take int>>")

    def aligned(part: pa.RecordBatch) -> pa.StructArray:
        found = [align_range(*(value.as_py() for value in row), tool()) for row in zip(*map(part.column, ("text", "skip", "take")), strict=True)]
        rows = [_flat(fragment) | {"n_a": n_a, "n_b": n_b, "right": right} for fragment, _, n_a, n_b, right in found]
        table = pa.Table.from_pylist(rows).append_column("links", _lists([links for _, links, *_ in found]))
        return table.to_struct_array().combine_chunks()

    parts = docs.select("row", F.inline(cut("text"))).repartition("row", "no")
    parts = stored(parts.mapInArrow(lambda batches: in_parts(batches, RANGES_AT_ONCE, ["row", "no"], aligned),
                                    f"row bigint, no int, {FRAGMENT}, n_a bigint, n_b bigint, right boolean, links {LINKS}"))
    sums = parts.groupBy("row").agg(F.min("right").alias("right"), F.sum("n_a").alias("n_a"), F.sum("n_b").alias("n_b"),
                                    F.flatten(F.collect_list("links")).alias("links"))
    fragments, last = parts.drop("n_a", "n_b", "right", "links"), parts.agg(F.max("no")).first()[0] or 0
    while last:
        fragments = fragments.groupBy("row", F.floor(F.col("no") / FAN_IN).alias("_to")).applyInArrow(_join_rows, f"row bigint, no bigint, {FRAGMENT}")
        last //= FAN_IN
    groups = F.concat_ws(";", F.when(F.col("head_a") != "", F.concat_ws("|", "head_a", "head_b")), F.when(F.col("groups") != "", F.col("groups")))
    right, none = F.col("right"), F.array().cast(LINKS)
    return fragments.join(sums, "row").select(
        "row", F.when(right, groups).otherwise("").alias("groups"), *(F.when(right, F.col(n)).otherwise(0).alias(n) for n in ("n_a", "n_b")),
        F.when(right, F.col("links")).otherwise(none).alias("links"))


def align(docs: DataFrame, definition: str, model: bytes, key: str = "doc_id", text: str = "text", size: int = RANGE_CHARS) -> DataFrame:
    """Align the tokens of every row's text: (row, ``key``, groups, n_a, n_b, links).

    ``definition`` is the JSON of a byte-level BPE tokenizer, ``model`` the content of a
    SentencePiece model.  Both encode a space and the text, as plain text.  ``groups``
    lists the groups of tokens, as ``ids|ids`` joined by semicolons; ``n_a`` and ``n_b``
    count tokens.  ``links`` holds the pairs of tokens that end together, as a * 2**32 + b,
    and how often each occurs (a pair may come several times).  Null and empty texts, and texts that
    a tokenizer does not give back byte by byte, have no tokens.  ``row`` tells rows
    repeated whole apart.  Texts of more than ``size`` characters are aligned in ranges
    of that size by different tasks.  ``docs`` is read twice and must be files or a stored frame.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))
    tool = lambda: aligner(*shared.value)
    short = lambda batches: in_parts(batches, TEXTS_AT_ONCE, ["row", "key"], lambda part: _align_short(part.column("text"), tool().words))
    rows = with_row(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "row")
    is_long = F.coalesce(F.length("text"), F.lit(0)) > size
    found = rows.where(~is_long).mapInArrow(
        short, f"row bigint, key {rows.schema['key'].dataType.simpleString()}, groups string, n_a bigint, n_b bigint, links {LINKS}")
    long = rows.where(is_long)
    found = found.unionByName(_align_long(long, tool, size).join(long.select("row", "key"), "row"))
    return found.withColumnRenamed("key", key)


def score_links(aligned: DataFrame, sent: int = COUNTS_SENT) -> DataFrame:
    """How common the links of each row of ``aligned`` (stored) are: (row, n_links, n_best, count_sum).

    A pair's count is the number of links in all rows that hold it.  ``n_best`` counts
    the links whose pair has the highest count among those with the same second
    token, ties included; ``count_sum`` adds the counts up.  Rows without links are left out.
    """
    links = aligned.select("row", F.inline("links"))
    counts = links.groupBy("pair").agg(F.sum("times").alias("count"))
    highest = counts.groupBy((F.col("pair") % 2**32).alias("b")).agg(F.max("count").alias("highest"))
    counts = stored(counts.join(highest, F.col("pair") % 2**32 == F.col("b")).select("pair", "count", (F.col("count") == F.col("highest")).cast("int").alias("best")))
    if counts.limit(sent + 1).count() <= sent:
        known = links.join(F.broadcast(counts), "pair")
    else:  # fewer than ``sent`` pairs can each hold more than that share of all links; the others are even enough to shuffle
        common = F.col("count") * sent > counts.agg(F.sum("count")).first()[0]
        known = links.join(F.broadcast(counts.where(common)), "pair", "left")
        known = known.where("count is not null").unionByName(known.where("count is null").drop("count", "best").join(counts.where(~common), "pair"))
    return known.groupBy("row").agg(F.sum("times").alias("n_links"), F.sum(F.col("times") * F.col("best")).alias("n_best"),
                                    F.sum(F.col("times") * F.col("count")).alias("count_sum"))
