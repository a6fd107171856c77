"""Column expressions for the raw text and number formats of scrape items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_price(col: Column) -> Column:
    """All digits of the text before its first space, joined, as bigint.

    '£2,500 pcm' gives 2500 and '£576.92 pw' gives 57692 (the pence are kept
    as digits, as the stored figures always have been). Text with no digit
    before the first space, such as 'POA' or '£ 2,500 pcm', gives null.
    """
    digits = F.regexp_replace(F.substring_index(col, " ", 1), "[^0-9]", "")
    return F.when(digits == "", F.lit(None).cast("bigint")).otherwise(digits.try_cast("bigint"))


def iso_date(col: Column) -> Column:
    """Calendar date written in the first ten characters of an ISO timestamp.

    The day is the one in the text's own offset: going through a timestamp
    would move it to the session zone. Invalid text gives null.
    """
    return F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd")


def half_precision(col: Column) -> Column:
    """Round a double to the nearest IEEE half-precision value, ties to even.

    The spacing of half floats near x is 2^(e-10) with e = floor(log2|x|),
    never below the subnormal spacing 2^-24. Dividing by a power of two is
    exact, so banker's rounding of the quotient gives the nearest half float.
    2.0009 becomes 2.0 and 2.001 becomes 2.001953125.
    """
    ax = F.abs(col)
    exponent = F.greatest(F.floor(F.log2(ax)), F.lit(-14)) - 10
    unit = F.pow(F.lit(2.0), exponent)
    rounded = F.bround(col / unit, 0) * unit
    return (
        F.when(col.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(col), col)
        .when(col == 0, F.lit(0.0))
        .when(ax >= 65520.0, F.when(col > 0, F.lit(float("inf"))).otherwise(F.lit(float("-inf"))))
        .otherwise(rounded)
    )


def presence_flag(col: Column) -> Column:
    """True when a value is present and non-zero; a deposit amount becomes a flag."""
    return F.coalesce(col, F.lit(0)) != 0


def last_token(col: Column, sep: str = " ") -> Column:
    """Last separator-delimited token: 'Zone 2/3' gives '2/3'."""
    return F.substring_index(col, sep, -1)


def nan_to_null(col: Column) -> Column:
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)
