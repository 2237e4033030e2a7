"""Text standardization.

Source systems compare text ignoring letter case and trailing spaces.  Spark
compares bytes, so every comparison, grouping and join on text goes through
``ci`` (upper case, trailing spaces removed) while the original value is the
one that is output.  Keeping the rule in one place lets it be switched off.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions._col import as_col

# Set to False to compare text byte for byte instead.
CASE_INSENSITIVE = True


def ci(col) -> Column:
    """Comparison form of a text value: upper case without trailing spaces."""
    c = as_col(col)
    return F.upper(F.rtrim(c)) if CASE_INSENSITIVE else c


def ci_sql(expr: str) -> str:
    """``ci`` as SQL text, for view definitions."""
    return f"upper(rtrim({expr}))" if CASE_INSENSITIVE else expr


def decode_codes(col, mapping: Mapping[str, str], default: str = "n/a") -> Column:
    """Closed code list: the code after trimming spaces and ignoring case.

    Unknown codes and NULL give ``default``.
    """
    key = F.upper(F.trim(as_col(col)))
    out = None
    for code, label in mapping.items():
        cond = key == F.lit(code.upper())
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def standardize_values(col, mapping: Mapping[str, str], trim: bool = False,
                       missing: str = "n/a") -> Column:
    """Open value mapping.

    NULL, empty or all-space values give ``missing``; values that equal a
    mapping key (ignoring case and trailing spaces) give its label; anything
    else passes through unchanged (trimmed first when ``trim`` is set).
    """
    value = F.trim(as_col(col)) if trim else as_col(col)
    key = ci(value)
    out = F.when(value.isNull() | (F.rtrim(value) == F.lit("")), F.lit(missing))
    for code, label in mapping.items():
        out = out.when(key == F.lit(code.upper()), F.lit(label))
    return out.otherwise(value)


def split_category(col) -> Column:
    """Category id: the first five characters of a product key, '-' made '_'."""
    return F.translate(F.substring(as_col(col), 1, 5), "-", "_")


def split_product_number(col) -> Column:
    """Product number: the product key from its seventh character on."""
    return F.substr(as_col(col), F.lit(7))


def strip_prefix(col, prefix: str) -> Column:
    """Remove one leading ``prefix`` (any letter case)."""
    c = as_col(col)
    n = len(prefix)
    return F.when(F.upper(F.substring(c, 1, n)) == F.lit(prefix.upper()),
                  F.substr(c, F.lit(n + 1))).otherwise(c)


def strip_separators(col, chars: str = "-") -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(as_col(col), chars, "")


def prefer_source(primary, fallback, missing: str = "n/a") -> Column:
    """The primary value unless it is missing (NULL or ``missing``, compared
    ignoring case and trailing spaces), then the fallback, then ``missing``."""
    p = as_col(primary)
    return F.when(ci(p) != F.lit(missing.upper()), p).otherwise(
        F.coalesce(as_col(fallback), F.lit(missing)))
