"""Text cleaning expressions (all JVM-side, no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters trimmed from values: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (all six characters above, not only spaces)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def blank_to_null(c: Column) -> Column:
    """Trimmed value, or null when the value is null or only white space."""
    t = strip_ws(c)
    return F.when(t != "", t)


def is_blank(c: Column) -> Column:
    """True when null, empty or only white space."""
    return c.isNull() | (strip_ws(c) == "")


def title_words(c: Column) -> Column:
    """Upper-case the first character of each space-separated word and lower-case the rest.

    Unlike ``initcap`` this splits words on spaces only, so 'T-SHIRT' becomes 'T-shirt'
    and 'x-ray' becomes 'X-ray'; the text is trimmed first.
    """
    words = F.split(strip_ws(c), " ")
    cased = F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))))
    return F.array_join(cased, " ")


# Category synonyms applied after title-casing: the singular grocery spelling is
# merged into the plural one; every other value maps to itself.
CATEGORY_SYNONYMS = {"Grocery": "Groceries"}


def canonical_category(c: Column, synonyms: dict[str, str] | None = None) -> Column:
    """Canonical category: trimmed, title-cased per word, synonyms merged; null when blank."""
    synonyms = CATEGORY_SYNONYMS if synonyms is None else synonyms
    titled = title_words(c)
    out = titled
    for raw, canon in synonyms.items():
        out = F.when(titled == raw, F.lit(canon)).otherwise(out)
    return F.when(~is_blank(c), out)


def letter_digit_words(c: Column) -> Column:
    """Lower-cased words made of Unicode letters and digits; punctuation separates words."""
    return F.filter(F.split(F.lower(c), r"[^\p{L}\p{Nd}]+"), lambda w: w != "")


def whitespace_words(c: Column) -> Column:
    """Words as maximal runs of characters other than space, tab, LF, CR, FF and VT."""
    return F.filter(F.split(c, r"[ \t\n\r\f\u000B]+"), lambda w: w != "")
