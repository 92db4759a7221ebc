"""Similar groups, token alignment and ranked search against plain Python, with odd rows made up for the test."""

import math
import random
import re
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillroll.llm import alignment, chosen_paths, pieces, ranked_search, token_files
from tillroll.llm.byte_pairs import byte_pair_encoder

LOWER = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
ODD = [None, "", " \n\t", "one", "one two", "ONE two", "▁ mark", "a<|endoftext|>b <s> </s>", "tab\tand\r\n\nlines  \x0b end ", "né\xa0 x 日本語 😀",
       "no" + "space" * 60, "\x00 nul", "'S 's don't", "x" * 300 + " y " + "z" * 120]


def _words(seed, n, known=3000):
    return [f"w{random.Random(seed * 100_003 + i).randrange(known)}" for i in range(n)]


def _table(spark, texts, ids=None):
    rows = [(i, text, "clash") for i, text in zip(ids or range(len(texts)), texts, strict=True)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string").repartition(3).checkpoint()


def _groups(rows):
    """(size of the set, smallest id reachable) of every row, by comparing all pairs."""
    sets, root = [], list(range(len(rows)))
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set())
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {}
    for (i, _), r in zip(rows, root, strict=True):
        least[r] = min((x for x in (least.get(r), i) if x is not None), default=None)
    return sorted(((i, len(s), least[r], i == least[r]) for (i, _), s, r in zip(rows, sets, root, strict=True)), key=str)


@pytest.mark.parametrize("limits", [{}, {"few": 0, "volume": 500}])
def test_similar_groups_match_all_pairs(spark, limits):
    texts = [*ODD, "ONE TWO", "one"]
    for family in range(4):
        base = _words(family, 60)
        for copy in range(12):  # copies with one to three changed words: some pairs are linked, others only through others
            changed = list(base)
            for i in range(copy % 4):
                changed[(copy * 7 + i * 19) % 60] = f"new{copy}{i}"
            texts.append(" ".join(changed))
    texts += [" ".join(_words(99, 40) + _words(100 + i, 12)) for i in range(12)]  # much in common, but too little
    ids = [None if i in (3, 20) else i // 2 if i in (30, 31) else i for i in range(len(texts))]
    docs = _table(spark, texts, ids)
    found = chosen_paths.group_similar(docs.withColumnRenamed("score", "kept"), **limits)
    assert found.columns == ["doc_id", "text", "n_shingles", "component_id", "kept"]
    assert sorted((tuple(r) for r in found.drop("text").collect()), key=str) == _groups(list(zip(ids, texts, strict=True)))


def _aligned(text, tokenizer, library, a_bytes):
    piece = lambda i: bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i) else library.id_to_piece(i).replace("▁", " ").encode()
    a, b = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids, library.encode(text or "")
    parts = [a_bytes[i] for i in a], [piece(i) for i in b]
    if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
        return "", [], 0, 0
    ends, groups, links, i0, j0 = {e: j for j, e in enumerate(accumulate(map(len, parts[1])))}, [], [], 0, 0
    for i, end in enumerate(accumulate(map(len, parts[0]))):
        if end in ends:
            j = ends[end]
            groups.append("|".join(",".join(map(str, ids)) for ids in (a[i0 : i + 1], b[j0 : j + 1])))
            links.append((a[i], b[j]))
            i0, j0 = i + 1, j + 1
    return ";".join(groups), links, len(a), len(b)


def test_tokens_of_few_texts_are_held_at_once():
    batch = pa.RecordBatch.from_pydict({"row": range(600), "text": [f"w{i}" for i in range(600)]})
    found = list(alignment.in_parts([batch], 256, ["row"], lambda part: pa.StructArray.from_arrays([part.column("text")], ["groups"])))
    assert [part.num_rows for part in found] == [256, 256, 88]
    assert pa.Table.from_batches(found).to_pydict() == {"row": [*range(600)], "groups": [f"w{i}" for i in range(600)]}


@pytest.mark.parametrize("size", [1 << 15, 7])
def test_alignment_matches_whole_texts(spark, size):
    definition, model = token_files.tokenizer_file(), pieces.model_file()
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    library, a_bytes = sentencepiece.SentencePieceProcessor(model_proto=model), byte_pair_encoder(definition)[1]
    texts = [*ODD, ODD[-2], " ".join(_words(5, 400)), "The unbelievable transformation of tokenizers, naïvely re-tokenised."]
    expected = [_aligned(text, tokenizer, library, a_bytes) for text in texts]
    aligned = alignment.align(_table(spark, texts), definition, model, size=size).checkpoint()
    rows = {r.doc_id: r for r in aligned.collect()}
    for i, (groups, links, n_a, n_b) in enumerate(expected):
        pairs = Counter()
        for link in rows[i].links:
            pairs[link.pair >> 32, link.pair & 0xFFFFFFFF] += link.times
        assert (rows[i].groups, rows[i].n_a, rows[i].n_b, pairs) == (groups, n_a, n_b, Counter(links)), texts[i]
    counts = Counter(link for _, links, _, _ in expected for link in links)
    best = {b: max(c for (_, other), c in counts.items() if other == b) for _, b in counts}
    wanted = {rows[i].row: (len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
              for i, (_, links, _, _) in enumerate(expected) if links}
    for sent in (1_000_000, 20):
        assert {r[0]: tuple(r)[1:] for r in alignment.score_links(aligned, sent).collect()} == wanted


def test_fragments_join_in_any_order():
    parts = [alignment.Fragment(("1", "2")), alignment.Fragment(("", "3"), True, "4|5", ("6", "")), alignment.Fragment(),
             alignment.Fragment(("", "7"), True, "", ("", "")), alignment.Fragment(("8", "9"), True, "1|1;2|2", ("", ""))]
    join = alignment.join
    for a in parts:
        assert join(a, alignment.Fragment()) == join(alignment.Fragment(), a) == a
        for b in parts:
            for c in parts:
                assert join(join(a, b), c) == join(a, join(b, c))
    assert alignment.whole(join(join(parts[0], parts[1]), join(parts[3], parts[4]))) == "1|2,3;4|5;6|7;8|9;1|1;2|2"


def _ranked(docs, queries, k):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    for item, text in queries:
        scored = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            scored += [(-score, i is None, i or 0, i)] if score > 0 else []
        yield from ((item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scored)[:k], 1))


def test_ranked_search_matches_brute_force(spark):
    texts = [*ODD, *(" ".join(_words(i, 5 + i * 3, known=60)) for i in range(60)), "tie here", "tie here", "TIE-here", "w1 " * 5000]
    ids = [None if i == 20 else i for i in range(len(texts))]
    queries = [(1, "w1 w2 w3 W4 w5 w5"), (2, "tie"), (3, None), (4, "unknown"), (5, " ".join(_words(3, 200, known=60))), (5, "one 日本語")]
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    expected = sorted(_ranked(list(zip(ids, texts, strict=True)), queries, 10), key=str)
    for query_bytes in (1 << 20, 300):  # all queries at once, and in blocks
        found = ranked_search.search(_table(spark, texts, ids), asked, query_bytes=query_bytes)
        assert sorted((tuple(r) for r in found.collect()), key=str) == expected


def test_empty_tables(spark):
    docs, none = _table(spark, ["a b"]).limit(0).checkpoint(), spark.createDataFrame([], "item_id bigint, text string")
    assert chosen_paths.group_similar(docs).count() == 0
    assert ranked_search.search(docs, none).count() == 0
    aligned = alignment.align(docs, token_files.tokenizer_file(), pieces.model_file()).checkpoint()
    assert aligned.count() == 0 and alignment.score_links(aligned).count() == 0
