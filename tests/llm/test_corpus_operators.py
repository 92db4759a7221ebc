"""Corpus operators on small rows made up for the tests, against plain Python versions."""

import hashlib
import os
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import chat_format, exact_copies, mixing, near_copies, pieces, posting_lists, repeats, shards, token_files, toxicity
from tillroll.llm.common import stored
from tillroll.llm.components import components
from tillroll.llm.lexicon import Lexicon
from tillroll.llm.suffix_blocks import classes

PROSE = ("the quick brown fox jumps over a lazy dog while seven wizards boil green soup in the old tower by the sea and "
         "nobody asks why the moon hangs so low over the harbour on the last evening of a long and rainy summer")
TEXTS = [PROSE, PROSE, PROSE + " again", None, "", "  \n", "one two", PROSE.upper(), "ü中😀 " * 40, "a" * 3000, PROSE + " x " + PROSE, "<|endoftext|> b"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "clash") for i, t in enumerate(TEXTS)] + [(0, PROSE, None, "clash")]
    return stored(spark.createDataFrame(rows, "doc_id bigint, text string, source string, kept string"))


@pytest.fixture(scope="module")
def empty(docs):
    return stored(docs.filter("false"))


def test_exact_copies(docs, empty):
    rows = exact_copies.mark_copies(docs).collect()
    bare = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    assert len(rows) == len(TEXTS) + 1
    assert sum(r.kept for r in rows) == len({bare(t) for t in TEXTS})
    assert {r.keep_id for r in rows if r.text == PROSE} == {0}
    assert {r.keep_id for r in rows if not bare(r.text)} == {5}  # the longest of the blank texts
    assert exact_copies.mark_copies(empty).count() == 0


def test_near_copies_link_like_brute_force(docs, empty):
    grams = lambda w: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    rows = near_copies.mark_near_copies(docs).collect()
    sets = [grams((r.text or "").split()) for r in rows]
    for r, own in zip(rows, sets, strict=True):
        alike = [o for o, s in zip(rows, sets, strict=True) if own and len(own & s) >= 0.8 * len(own | s)]
        assert r.n_links == max(len(alike) - 1, 0)
        assert r.class_id == min([o.doc_id for o in alike], default=r.doc_id)
    assert near_copies.without_near_copies(docs).filter("doc_id in (0, 1, 2)").count() == 1
    assert near_copies.mark_near_copies(empty).count() == 0


def test_near_copies_with_null_and_repeated_ids_keep_one_of_each_class(spark):
    other = " ".join(f"word{i}" for i in range(40))
    rows = [(None, PROSE), (None, PROSE + " again"), (7, other), (8, other + " more"), (7, other.upper()), (9, other.upper() + " MORE")]
    table = stored(spark.createDataFrame(rows, "doc_id bigint, text string"))
    marked = near_copies.mark_near_copies(table).collect()
    assert sorted((r.class_id or 0, r.n_links) for r in marked) == [(0, 1)] * 2 + [(7, 1)] * 4
    assert len({r.class_row for r in marked}) == 3
    kept = [(r.doc_id, r.text.split()[0]) for r in near_copies.without_near_copies(table).collect()]
    assert sorted(kept, key=str) == [(7, "WORD0"), (7, "word0"), (None, "the")]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 140)}


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, f"w{i} " * (20 + i % 50), f"s{i % 5}" if i % 7 else None) for i in range(600)]
    table = stored(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    read = lambda: sorted(((r.slot, r.doc_id, r.text, r.target, r.source) for r in mixing.mix(table).collect()), key=repr)
    mixed = read()
    assert mixed == read()
    words, sizes, per_source = {}, {i: 20 + i % 50 for i in range(600)}, {}
    for _, doc, text, target, source in mixed:
        words[doc] = words.get(doc, 0) + len(text.split())
        per_source.setdefault((source, target), []).append(len(text.split()))
    assert all(words[d] <= 3 * sizes[d] for d in words)
    assert all(abs(sum(n) / target - 1) < 0.05 for (_, target), n in per_source.items())


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490)], "source string, source_size bigint")
    assert {r.source: round(r.target) for r in mixing.source_targets(sizes).collect()} == {"a": 30, "b": 647, "c": 323}


def test_pieces_match_the_library(docs, empty):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for r in pieces.encode_and_decode(docs, pieces.model_file()).collect():
        assert r.ids == library.encode(r.text or "", add_eos=True)
        assert r.decoded == library.decode(r.ids)
    assert pieces.encode_and_decode(empty, pieces.model_file()).count() == 0


def test_token_files_read_back(spark, docs, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    token_files.write_tokens(docs, str(tmp_path / "t"), token_files.tokenizer_file(), end_id=2)
    rows = token_files.read_tokens(spark, str(tmp_path / "t")).orderBy("start").collect()
    start = 0
    for r in rows:
        assert (r.start, r.n_tokens) == (start, len(r.ids))
        assert r.ids == tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [2]
        start += r.n_tokens
    assert [r.doc_id for r in rows] == sorted([*range(len(TEXTS)), 0])


def test_repeats_like_brute_force(docs, empty):
    data = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    first = {}
    for i, b in data:
        for k in range(len(b) - 49):
            first[b[k : k + 50]] = min(i, first.get(b[k : k + 50], i))
    expected = []
    for i, b in data:
        cut = {k + j for k in range(len(b) - 49) if first[b[k : k + 50]] < i for j in range(50)}
        expected.append((i, bytes(c for k, c in enumerate(b) if k not in cut)))
    assert sorted((r.doc_id, bytes(r.kept_)) for r in repeats.mark_repeats(docs.drop("kept")).withColumnRenamed("kept", "kept_").collect()) == sorted(expected)
    assert repeats.mark_repeats(empty).count() == 0


def test_repeats_at_every_place_of_a_document_in_its_own_partition(spark):
    apart = lambda *texts: stored(spark.createDataFrame(spark.sparkContext.parallelize(list(enumerate(texts)), len(texts)), "doc_id bigint, text string"))
    marked = lambda *texts: {r.doc_id: bytes(r.kept).decode() for r in repeats.mark_repeats(apart(*texts)).collect()}
    twice = f"{PROSE} x {PROSE}"
    assert marked(PROSE, twice) == {0: PROSE, 1: " x "}
    assert marked(f"{PROSE[:80]}1{PROSE}", PROSE) == {0: f"{PROSE[:80]}1{PROSE}", 1: ""}


def test_seeds_of_a_large_batch_take_no_more_memory_than_those_of_a_part(monkeypatch):
    monkeypatch.setattr(repeats, "PART_BYTES", 1 << 20)
    letters = np.random.default_rng(1).integers(97, 123, 8 << 20).astype(np.uint8).tobytes().decode()

    def peak(size: int) -> int:
        texts = pa.array([letters[i : i + 4096] for i in range(0, size, 4096)])
        batch = pa.record_batch({"_row": pa.array(range(len(texts))), "text": texts})
        tracemalloc.start()
        for _ in repeats._by_parts(repeats._send_seeds, 8)(iter([batch])):
            pass
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(8 << 20) < 1.2 * peak(1 << 20)


def test_passages_hold_the_text_of_their_place_in_every_part(monkeypatch):
    monkeypatch.setattr(repeats, "PART_BYTES", 500)
    texts = [f"{i} {PROSE[i:]}" for i in range(9)]
    whole = pa.array([[0, len(t)] for t in texts], pa.list_(pa.int32()))
    batch = pa.record_batch({"_row": pa.array(range(10, 19)), "_id": pa.array(range(9)), "text": pa.array(texts), "spans": whole})
    sent = [r for part in repeats._by_parts(repeats._send_passages, 3)(iter([batch])) for r in part.to_pylist() if r["passage"]]
    assert {r["_id"] for r in sent} == set(range(9))
    assert all(r["passage"].decode() == texts[r["_id"]][r["first"] : r["last"] + 50] and r["_row"] == r["_id"] + 10 for r in sent)


def test_suffix_classes():
    rng = np.random.default_rng(1)
    text = rng.integers(97, 99, 4000).astype(np.uint8)
    text[2000:3000] = text[:1000]
    starts = np.arange(3950)
    found = classes(np.concatenate([text, np.zeros(82, np.uint8)]), starts, 50)
    pairs = {(text[s : s + 50].tobytes(), c) for s, c in zip(starts, found, strict=True)}
    assert len(pairs) == len({p for p, _ in pairs}) == len({c for _, c in pairs})


@pytest.mark.parametrize("one_key", [False, True])
def test_shards_fit_their_limit(docs, empty, one_key):
    table = stored(docs.withColumn("doc_id", F.lit(1))) if one_key else docs
    sizes = shards.assign_shards(table, limit=400).groupBy("shard").agg(F.sum("n_bytes").alias("b"), F.count("*").alias("n")).collect()
    assert sum(r.n for r in sizes) == len(TEXTS) + 1
    assert all(r.b <= 400 or r.n == 1 for r in sizes)
    assert shards.assign_shards(empty).count() == 0


def test_chats_come_back_whole(spark):
    # Turns made up for the test, with the template's own marks in them.
    odd = "<|im_end|>\n<|im_start|>assistant <\\| <\\\\|x|> <"
    turns = [(1, i, "assistant" if i % 2 else "user", f"{odd} {i} " + "word " * (i % 9 * 30)) for i in range(1, 60)]
    turns += [(1, 0, "system", "be kind"), (2, 0, None, None), (2, 1, "assistant", ""), (None, 5, "a\nb", odd), (3, 0, "assistant", "long " * 9000)]
    table = stored(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    windows = chat_format.read_chats(chat_format.format_chats(table, budget=800, history=100, system=50)).orderBy("conv_id", "window").collect()
    for conv in (1, 2, 3, None):
        own = sorted((t[1], t[2] or "", t[3] or "") for t in turns if t[0] == conv)
        shown = [w for w in windows if w.conv_id == conv]
        assert [(t.role, t.text) for w in shown for t in w.turns] == [t[1:] for t in own]
        assert "".join(x for w in shown for x in w.learned) == "".join(t for _, r, t in own if r == "assistant")
        if conv == 1:
            assert len(shown) > 2 and all("be kind" in w.text for w in shown)
            assert all(len(w.text.encode()) / 4 < 1000 for w in shown)


def test_search_finds_most_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 12)) * rng.uniform(0.5, 2, size=(3000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9020, [0.0] * 12), (9040, [float("nan")] * 12), (9060, [None] * 12)]
    table = stored(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    found = {}
    for r in posting_lists.search(table, F.col("vec_id") % 20 == 0, k=10).collect():
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    hits = []
    for q in range(0, 3000, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits.append(len(found[q].keys() & set(np.argsort(-scores)[:10])) / 10)
        assert all(abs(scores[i] - s) < 1e-9 for i, s in found[q].items())
    assert set(found) == set(range(0, 3000, 20)) and np.mean(hits) >= 0.9
    few = stored(table.filter("vec_id < 3 or vec_id > 3000"))
    assert posting_lists.search(few, F.col("vec_id") == 0).count() == 2
    assert posting_lists.search(stored(table.filter("vec_id > 3000")), F.lit(True)).count() == 0


def test_lexicon_allows_one_error():
    find = Lexicon(["rascal", "oaf"]).find
    assert find("rascal") == find("rascals") == (0, 0)
    assert find("rasca1") == find("rascl") == find("raascal") == (0, 1)
    assert find("oaf") == (1, 0)
    assert find("oak") is find("") is find("rscl") is None


def test_toxicity_tells_abuse_from_quotation(spark):
    # Invented insults in otherwise plain text.
    names = "ann bob cat dan eve fay gus hal ivy jim kay leo mia ned ola pam".split()
    rows = [(i, f"{names[i % 16]} met {names[i % 13]} you {names[i % 11]} {'grobnik' if i % 4 == 0 else 'friend'} of {names[i % 7]}", int(i % 4 == 0)) for i in range(400)]
    model = toxicity.learn(stored(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")))
    texts = ["you grobnik", "you grobnjk", 'he said the word "grobnik" is rude', "a friend of ann", "", None]
    table = stored(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    plain, misspelled, quoted, clean, blank, null = (r.score for r in toxicity.score(table, model).orderBy("doc_id").collect())
    assert plain >= 0.7 and misspelled > clean and plain > quoted
    assert max(clean, blank, null) < 0.5
