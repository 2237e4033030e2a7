"""Sales amount and unit price repair.

Both repairs read the *raw* row; applying them in sequence would feed the
repaired amount into the price rule.  Integer arithmetic follows the source
system: products overflow loudly (ANSI mode) and division truncates toward
zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions._col import as_col


def expected_amount(quantity, price) -> Column:
    """Quantity times the absolute unit price; NULL if either is NULL."""
    return as_col(quantity) * F.abs(as_col(price))


def repair_amount(sales, quantity, price) -> Column:
    """The expected amount where the raw one is NULL, not positive or different.

    When the expected amount is NULL the inequality is unknown and a positive
    raw amount survives.
    """
    s = as_col(sales)
    e = expected_amount(quantity, price)
    return F.when(s.isNull() | (s <= 0) | (s != e), e).otherwise(s)


def derive_unit_price(sales, quantity, price) -> Column:
    """Raw price when positive, else raw amount div quantity (zero quantity: NULL)."""
    s, q, p = as_col(sales), as_col(quantity), as_col(price)
    # (s - s % q) is a multiple of q, so the division is exact and the cast
    # truncates toward zero like integer division.
    derived = F.when(q != 0, ((s - s % q) / q).cast("int"))
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p)
