"""Date expressions: multi-format parsing, integer date keys and UTC calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import strip_ws

# The three raw date layouts of the point-of-sale feed, tried in this order.  Each
# entry is (label, shape, parse pattern); day and month may have one or two
# digits, the year always four.
DATE_FORMATS = [
    ("YYYY-MM-DD", r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    ("DD-MM-YYYY", r"^\d{1,2}-\d{1,2}-\d{4}$", "d-M-yyyy"),
    ("DD/MM/YYYY", r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
]


def _parse_with(value: Column, shape: str, pattern: str) -> Column:
    # The shape check fixes the digit counts; try_to_date is strict, so impossible
    # dates such as 31/02/2023 give null.
    return F.when(value.rlike(shape), F.try_to_date(value, pattern))


def parse_date_multi(c: Column, formats=DATE_FORMATS) -> Column:
    """Parse text in the first listed layout that names a real date; null otherwise."""
    value = strip_ws(c)
    return F.coalesce(*[_parse_with(value, shape, pattern) for _, shape, pattern in formats])


def date_format_label(c: Column, formats=DATE_FORMATS) -> Column:
    """Label of the first layout that parses the text to a real date; null if none does."""
    value = strip_ws(c)
    out = F.lit(None).cast("string")
    for label, shape, pattern in reversed(formats):
        out = F.when(_parse_with(value, shape, pattern).isNotNull(), F.lit(label)).otherwise(out)
    return out


def date_key(d: Column) -> Column:
    """Integer YYYYMMDD key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.call_function("div", F.unix_micros(ts), F.lit(MICROS_PER_DAY)).cast("int"))
