import os

import pandas as pd

from tillroll.operators.documents import ordered_insert


def brute_force(rows):
    present, out = set(), []
    for b in sorted({r[1] for r in rows}):
        for _id, _b, p in sorted((r for r in rows if r[1] == b), key=lambda r: r[2]):
            if _id in present:
                break
            present.add(_id)
            out.append((_id, b, p))
    return sorted(out)


def test_ordered_insert_handmade_batches(spark):
    rows = [("a", 0, 0), ("b", 0, 1), ("a", 0, 2), ("c", 0, 3),      # within-batch duplicate cuts at 2
            ("c", 1, 0), ("b", 1, 1),                                # c was skipped, so it inserts; b refuses
            ("d", 1, 2),
            ("b", 2, 0), ("e", 2, 1),                                # refused at position 0
            ("d", 3, 0), ("f", 3, 1)]                                # d skipped in batch 1, so it inserts
    df = spark.createDataFrame(rows, "_id string, batch_id bigint, batch_pos int")
    inserted, report = ordered_insert(df)
    got = sorted((r._id, r.batch_id, r.batch_pos) for r in inserted.collect())
    assert got == brute_force(rows)
    rep = {r.batch_id: (r.inserted, r.first_refused_pos) for r in report.collect()}
    assert rep == {0: (2, 2), 1: (1, 1), 2: (0, 0), 3: (2, None)}


def test_ordered_insert_matches_sequential_on_table(spark, odd):
    pdf = pd.read_parquet(os.path.join(odd, "product_docs.parquet"), columns=["_id", "batch_id", "batch_pos"])
    rows = [tuple(x) for x in pdf.itertuples(index=False)]
    inserted, _ = ordered_insert(spark.createDataFrame(pdf))
    got = sorted((r._id, r.batch_id, r.batch_pos) for r in inserted.collect())
    assert got == brute_force(rows)
