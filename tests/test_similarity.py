import os

import numpy as np
import pandas as pd
from tillroll.operators.passages import chunk, keyword_matches


def _unit(m):
    n = np.linalg.norm(m, axis=1, keepdims=True)
    return np.divide(m, n, out=np.zeros_like(m), where=n > 0)


def _frame(spark, ids, labels, vecs):
    rows = [(int(i), l, [float(x) for x in v]) for i, l, v in zip(ids, labels, vecs)]
    return spark.createDataFrame(rows, "id bigint, label string, v array<float>")


def test_chunk_laws_and_keywords(spark):
    text = " ".join(f"w{i}" for i in range(23))
    df = spark.createDataFrame([(1, text), (2, "\tone  two\nthree "), (3, None), (4, "   ")], "id bigint, t string")
    rows = sorted(chunk(df, "id", "t", size=10, overlap=3).collect(), key=lambda r: (r.id, r.chunk_no))
    doc1 = [r for r in rows if r.id == 1]
    assert [r.start_word for r in doc1] == [0, 7, 14]
    assert [r.n_words for r in doc1] == [10, 10, 9]
    for a, b in zip(doc1, doc1[1:]):
        assert a.text.split()[-3:] == b.text.split()[:3]
    assert {w for r in doc1 for w in r.text.split()} == set(text.split())
    assert [(r.id, r.text) for r in rows if r.id != 1] == [(2, "one two three")]
    kw = spark.createDataFrame([(1, "Cricket, cricket and COOKING!"), (2, "crickets"), (3, None)], "id bigint, t string")
    got = {r.id: r.matched_terms for r in keyword_matches(kw, "id", "t", ["cricket", "Cooking"]).collect()}
    assert got == {1: 2}
