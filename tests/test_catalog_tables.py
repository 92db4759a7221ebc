"""Catalogue queries over the product document table, checked against plain Python versions."""

import json
import os

import pandas as pd

from tillroll.plans import catalog


def _collection(folder):
    pdf = pd.read_parquet(os.path.join(folder, "product_docs.parquet")).sort_values(["batch_id", "batch_pos"])
    present, keep = set(), []
    for _, batch in pdf.groupby("batch_id", sort=True):
        for idx, _id in zip(batch.index, batch["_id"]):
            if _id in present:
                break
            present.add(_id)
            keep.append(idx)
    return pdf.loc[keep]


def test_insert_and_layouts(spark, odd):
    want = _collection(odd)
    got = catalog.inserted_collection(spark, odd)
    assert sorted(r["_id"] for r in got.select("_id").collect()) == sorted(want["_id"])
    counts = {r.category: r.n_documents for r in catalog.layout_by_category(spark, odd).collect()}
    assert counts == want.groupby("category").size().to_dict()
    stats = {r.category: (r.n_documents, r.max_amount, r.min_amount)
             for r in catalog.layout_sorted_by_price(spark, odd).collect()}
    for cat, g in want.groupby("category"):
        amounts = [p["amount"] for p in g.price if p is not None and p["amount"] is not None]
        assert stats[cat] == (len(g), max(amounts) if amounts else None, min(amounts) if amounts else None)


def test_nested_queries(spark, odd):
    coll = _collection(odd)
    above = sorted((r.sku, r.amount) for r in catalog.doc_priced_above(spark, odd).collect())
    want = sorted((s, p["amount"]) for s, c, p in zip(coll.sku, coll.category, coll.price)
                  if c == "Electronics" and p is not None and p["amount"] is not None and p["amount"] > 20000)
    assert above == want

    def expiry(spec):
        try:
            v = json.loads(spec)["batch_info"]["expiry_date"]
        except (ValueError, KeyError, TypeError):
            return None
        return v if isinstance(v, str) else None

    expiring = sorted((r.sku, r.expiry_date) for r in catalog.doc_expiring_before(spark, odd).collect())
    want = sorted((s, expiry(sp)) for s, c, sp in zip(coll.sku, coll.category, coll.specifications)
                  if c == "Groceries" and expiry(sp) is not None and expiry(sp) < "2025-01-01")
    assert expiring == want


def test_promotion_counts(spark, odd):
    coll = _collection(odd)
    r = catalog.promo_update(spark, odd).first()
    assert (r.matched_count, r.modified_count, r.updated_id) == (1, 1, min(coll["_id"]))
