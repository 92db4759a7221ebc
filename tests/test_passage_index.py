"""The piece encoder and the stored passage index against plain Python."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.functions.encoders import PieceEncoder, piece_encoder
from tillroll.operators.passages import chunk
from tillroll.plans import passages
from tillroll.sources.tables import read_table


def _plain_vector(text, table):
    """Longest piece first, word by word."""
    found = []
    for word in re.findall(r"[a-z0-9]+", text.lower()):
        at = 0
        while at < len(word):
            end = max(e for e in range(at + 1, len(word) + 1) if ("##" if at else "") + word[at:e] in table)
            found.append(table[("##" if at else "") + word[at:end]])
            at = end
    total = np.sum(found, axis=0, dtype=float) if found else np.zeros(384)
    return total / (np.linalg.norm(total) or 1)


@pytest.fixture(scope="module")
def encoder(spark, sf):
    return piece_encoder(read_table(spark, sf, "encoder_pieces"))


def test_odd_texts(encoder):
    out = encoder(pa.array([None, "", "?!", "CAFÉ café", "cafe cafe", "日本"])).to_pylist()
    assert out[0] is None and not any(out[1]) and not any(out[2]) and not any(out[5])
    assert out[3] == out[4] and abs(np.linalg.norm(out[3]) - 1) < 1e-6
    assert encoder(pa.array([], pa.string())).to_pylist() == []
    assert PieceEncoder(["ab", "a", "##b"], np.eye(3)).pieces_of("abbxb") == [0, 2, 2]


def test_index_after_changes_equals_a_new_one(spark, encoder, tmp_path):
    long = " ".join(f"payment {i}" for i in range(300))
    first = spark.createDataFrame([(1, "termination notice"), (2, long), (3, None), (4, " \n"), (5, "gone soon"), (6, long)], "agreement_id bigint, text string")
    later = spark.createDataFrame([(1, "termination notice"), (2, "short now"), (3, "new text"), (6, long), (6, long), (None, "no key")], "agreement_id bigint, text string")
    load = lambda table, path: passages.load_index(table, encoder, str(tmp_path / path), "agreement_id")
    read = lambda path: sorted(map(tuple, passages.read_index(spark, str(tmp_path / path), "agreement_id").collect()))
    assert load(first, "a") == {"encoded": 4, "kept": 0, "dropped": 0}
    before = read("a")
    assert load(first, "a") == {"encoded": 0, "kept": 4, "dropped": 0} and read("a") == before
    assert [r[:4] for r in before if r[0] == 2] == [(2, 0, 0, 250), (2, 1, 200, 250), (2, 2, 400, 200)]
    (tmp_path / "a/passages/run=2").mkdir()  # what a run leaves that stopped half-way
    assert load(later, "a") == {"encoded": 2, "kept": 2, "dropped": 1}
    load(later, "b")
    assert read("a") == read("b")
    load(first, "a")  # texts that come back
    assert read("a") == before


def test_questions_find_passages_on_their_subject(spark, sf, encoder):
    index = passages.agreement_index(spark, sf)
    expected = chunk(read_table(spark, sf, "agreements"), "agreement_id", "text")
    assert index.drop("embedding").exceptAll(expected).count() == 0 == expected.exceptAll(index.drop("embedding")).count()
    # Made up for the test: two passages that use other words than the question.
    texts = spark.createDataFrame([(1, 0, 0, "trademark copyright licence authorship"), (2, 0, 0, "billing invoice remittance fee")],
                                  "agreement_id bigint, chunk_no int, start_word int, text string")
    texts = passages.embed(texts, F.col("text"), encoder)
    asked = spark.createDataFrame([(7, "Is there a rule on patent?"), (8, "What happens on payment?"), (9, "???")], "question_id bigint, text string")
    found = passages.answers(asked, texts, encoder, "agreement_id", k=1).collect()
    assert sorted((r.question_id, r.agreement_id) for r in found) == [(7, 1), (8, 2)]


def test_encoder_takes_few_texts_at_once(monkeypatch):
    import numpy as np
    import pyarrow as pa

    from tillroll.functions import encoders

    texts, encoder = pa.array(["a b", None, "b", "", "a a b"]), encoders.PieceEncoder(["a", "b"], np.eye(2))
    whole = encoder(texts)
    monkeypatch.setattr(encoders, "TEXTS", 2)
    assert encoder(texts).equals(whole) and encoder(texts[:0]).equals(whole[:0])
