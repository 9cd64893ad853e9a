"""Text rendering of numbers and token fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_text(x: Column) -> Column:
    """Shortest decimal text of a double, always with a fraction digit: 0.5, 0.531, 1.0.

    Spark renders very small or large doubles in E-notation; those go through a
    wide decimal and lose their trailing zeros instead.  Values that no decimal
    holds keep the E-notation.
    """
    # Spark's double-to-text is the shortest form, in E-notation exactly when
    # 0 < |x| < 1e-3 or |x| >= 1e7.
    plain_range = (F.abs(x) >= 1e-3) & (F.abs(x) < 1e7) | (x == 0)
    wide = F.regexp_replace(x.try_cast("decimal(38,18)").cast("string"), r"(\.[0-9]*?)0+$", "$1")
    wide = F.regexp_replace(wide, r"\.$", ".0")
    huge = F.concat(x.try_cast("decimal(38,0)").cast("string"), F.lit(".0"))
    beyond = F.when(F.abs(x) >= 1e-18, F.coalesce(wide, huge))
    return F.when(plain_range, x.cast("string")).when(x.isNotNull(), F.coalesce(beyond, x.cast("string")))


def price_key(price_text: Column) -> Column:
    """Map key of a book level: its price text as the shortest decimal of its value."""
    return decimal_text(price_text.try_cast("double"))


def join_token_field(tokens: Column, field: str) -> Column:
    """Join one field over a token array with ', ', in array order; NULL fields read N/A.

    NULL or empty token arrays give NULL.
    """
    def render(t: Column) -> Column:
        v = t[field]
        if field == "price":
            return decimal_text(v)
        if field == "winner":
            return F.when(v, F.lit("True")).when(~v, F.lit("False"))
        return v

    joined = F.array_join(F.transform(tokens, render), ", ", "N/A")
    return F.when(F.size(tokens) > 0, joined)


def blank_to_null(c: Column) -> Column:
    """Empty text stands for a missing value."""
    return F.nullif(c, F.lit(""))
