"""Laws of the joined sales table and the price history."""

import pytest
from pyspark.sql import functions as F

from tillroll.plans import warehouse, warehouse_reports
from tillroll.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_every_accepted_sale_appears_once_with_its_dimensions(spark, base):
    accepted = warehouse.classify(read_table(spark, base, "retail_txns")).where("reason is null")
    wide = warehouse_reports.wide_sales(spark, base)
    n, ids, unknown = wide.agg(F.count("*"), F.countDistinct("transaction_id"), F.count_if(F.col("full_date").isNull())).first()
    assert n == ids == accepted.count() and unknown == 0


def test_price_periods_follow_one_another(spark, base):
    periods = {}
    for r in warehouse_reports.product_price_history(spark, base).collect():
        periods.setdefault(r.product_name, []).append(r)
    for rows in periods.values():
        rows.sort(key=lambda r: r.valid_from)
        assert [r.is_current for r in rows] == [False] * (len(rows) - 1) + [True]
        for a, b in zip(rows, rows[1:]):
            assert (b.valid_from - a.valid_to).days == 1 and a.unit_price != b.unit_price
