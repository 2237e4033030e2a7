"""Column-level building blocks: text standardization, dates and amounts.

Each function takes and returns ``Column`` objects made only of Spark's
built-in expressions, so they stay inside whole-stage code generation.
"""

from strata.functions.amounts import derive_unit_price, expected_amount, repair_amount
from strata.functions.dates import (
    as_of_date,
    as_of_timestamp,
    null_future_dates,
    parse_int_date,
    stamp_load_time,
)
from strata.functions.text import (
    ci,
    ci_sql,
    decode_codes,
    prefer_source,
    split_category,
    split_product_number,
    standardize_values,
    strip_prefix,
    strip_separators,
)

__all__ = [
    "as_of_date", "as_of_timestamp", "ci", "ci_sql", "decode_codes", "derive_unit_price",
    "expected_amount", "null_future_dates", "parse_int_date", "prefer_source", "repair_amount",
    "split_category", "split_product_number", "stamp_load_time", "standardize_values",
    "strip_prefix", "strip_separators",
]
