"""The DataFrame queries return what their SQL statements state (DuckDB over the same tables)."""

import decimal
import math
import os

import duckdb
import pytest

from tillroll.plans import normalize


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(values):
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_category_names_match_sql_statement(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = normalize.categories_table(spark, base).collect()
    assert sorted(r.category_id for r in got) == list(range(1, len(got) + 1))
    assert _rows((r.category_name,) for r in got) == _rows(_duck(base, normalize.CATEGORY_NAMES_SQL))
