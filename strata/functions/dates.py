"""Dates: integer ``yyyyMMdd`` parsing and the run clock."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.config import AS_OF, as_of_literal
from strata.functions._col import as_col


def parse_int_date(col, strict: bool = True) -> Column:
    """Date spelled by an integer ``yyyyMMdd``.

    NULL, 0 and any value that is not exactly eight digits give NULL.  An
    eight-digit value that is no calendar date (``20240231``) raises when
    ``strict`` (the load aborts, as the source database does) and gives NULL
    otherwise.
    """
    c = as_col(col)
    if strict:
        # Arithmetic on the digits is far cheaper than formatting and parsing
        # text; under ANSI mode an impossible day or month raises.
        year = (c / 10_000).cast("int")
        month = ((c % 10_000) / 100).cast("int")
        parsed = F.make_date(year, month, c % 100)
    else:
        parsed = F.try_to_date(c.cast("string"), "yyyyMMdd")
    return F.when(c.between(10_000_000, 99_999_999), parsed)


def as_of_timestamp(as_of: _dt.datetime = AS_OF) -> Column:
    """The run clock as a zone-less timestamp literal."""
    return F.lit(as_of_literal(as_of)).cast("timestamp_ntz")


def as_of_date(as_of: _dt.datetime = AS_OF) -> Column:
    """The run clock's calendar date."""
    return F.lit(as_of.date().isoformat()).cast("date")


def null_future_dates(col, as_of: _dt.datetime = AS_OF) -> Column:
    """NULL for dates after the run clock; earlier dates are kept."""
    c = as_col(col)
    return F.when(c <= as_of_date(as_of), c)


def stamp_load_time(df, as_of: _dt.datetime = AS_OF, name: str = "dwh_create_date"):
    """Add the run clock as the load timestamp of every row."""
    return df.withColumn(name, as_of_timestamp(as_of))
