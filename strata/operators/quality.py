"""Data-quality operators.

Each returns a DataFrame of offending rows or values; an empty result means
the rule holds.  Text keys are compared ignoring case and trailing spaces
(``ci``); where several spellings fall into one group the smallest is shown.
Grouped checks aggregate map-side before shuffling, so a key held by a third
of all rows costs one partial count per task, not one hot task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import ci


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def _match_key(df: DataFrame, name: str) -> Column:
    return ci(F.col(name)) if _is_text(df, name) else F.col(name)


def repeated_keys(df: DataFrame, keys: Sequence[str], ignore_nulls: bool = False,
                  count_name: str = "duplicate_count") -> DataFrame:
    """Keys held by more than one row, in comparison form (``_g0``, ``_g1``, ...), with their row count.

    NULL forms one group unless ``ignore_nulls``; text keys group ignoring
    case and trailing spaces.
    """
    if ignore_nulls:
        df = df.where(all_present(keys))
    groups = [_match_key(df, k).alias(f"_g{i}") for i, k in enumerate(keys)]
    return df.groupBy(*groups).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def check_unique(df: DataFrame, keys: Sequence[str], ignore_nulls: bool = False,
                 count_name: str = "duplicate_count") -> DataFrame:
    """``repeated_keys`` under their own names, text in its smallest spelling.

    Rows are counted by comparison form; spellings are looked up for repeated keys alone.
    """
    repeated = repeated_keys(df, keys, ignore_nulls, count_name)
    groups = [f"_g{i}" for i in range(len(keys))]
    texts = [k for k in keys if _is_text(df, k)]
    if not texts:
        return repeated.select(*[F.col(g).alias(k) for k, g in zip(keys, groups)], count_name)
    matched = df.select(*[_match_key(df, k).alias(g) for k, g in zip(keys, groups)], *texts)
    found = repeated.select(count_name, *[F.col(g).alias(f"_r{g}") for g in groups])
    same = [F.col(g).eqNullSafe(F.col(f"_r{g}")) for g in groups]
    spelled = matched.join(found, same).groupBy(*groups, count_name).agg(
        *[F.array_min(F.collect_set(k)).alias(k) for k in texts])
    return spelled.select(*[F.col(k) if k in texts else F.col(g).alias(k) for k, g in zip(keys, groups)], count_name)


def all_present(cols: Sequence[str]) -> Column:
    """True when every listed column is non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any listed column is NULL."""
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.where(cond)


def untrimmed(col) -> Column:
    """Text starting or ending with a space character (tabs do not count)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.startswith(" ") | c.endswith(" ")


def check_trimmed(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any listed text column has leading or trailing spaces."""
    cond = None
    for c in cols:
        cond = untrimmed(c) if cond is None else cond | untrimmed(c)
    return df.where(cond)


def profile_values(df: DataFrame, col: str, count_name: str = "row_count") -> DataFrame:
    """Distinct values of a column (NULL included) with their row counts."""
    return (df.groupBy(ci(F.col(col)).alias("_g"))
              .agg(F.min(col).alias("value"), F.count(F.lit(1)).alias(count_name))
              .select("value", count_name))


def not_accepted(col: str, allowed: Iterable[str]) -> Column:
    """NULL, or a value outside ``allowed`` (ignoring case and trailing spaces)."""
    return F.col(col).isNull() | ~ci(F.col(col)).isin([ci(F.lit(a)) for a in allowed])


def check_accepted_values(df: DataFrame, col: str, allowed: Iterable[str]) -> DataFrame:
    """Rows whose value is NULL or not in ``allowed``."""
    return df.where(not_accepted(col, allowed))


def below_minimum(col: str, bound, inclusive: bool = True) -> Column:
    """NULL, or under the bound (``inclusive``: the bound itself passes)."""
    c = F.col(col)
    return c.isNull() | ((c < F.lit(bound)) if inclusive else (c <= F.lit(bound)))


def check_minimum(df: DataFrame, col: str, bound, inclusive: bool = True) -> DataFrame:
    return df.where(below_minimum(col, bound, inclusive))


def outside_dates(cols: Sequence[str], lo: _dt.date | None = None, hi: _dt.date | None = None) -> Column:
    """Any date before ``lo`` or after ``hi``; NULL dates never count."""
    cond = F.lit(False)
    for c in cols:
        if lo is not None:
            cond = cond | F.coalesce(F.col(c) < F.lit(lo.isoformat()).cast("date"), F.lit(False))
        if hi is not None:
            cond = cond | F.coalesce(F.col(c) > F.lit(hi.isoformat()).cast("date"), F.lit(False))
    return cond


def check_date_range(df: DataFrame, cols: Sequence[str], lo=None, hi=None) -> DataFrame:
    return df.where(outside_dates(cols, lo, hi))


def out_of_order(pairs: Sequence[tuple[str, str]]) -> Column:
    """An earlier date after its later date; comparisons with NULL pass."""
    cond = F.lit(False)
    for early, late in pairs:
        cond = cond | F.coalesce(F.col(early) > F.col(late), F.lit(False))
    return cond


def check_ordering(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    return df.where(out_of_order(pairs))


def check_references(child: DataFrame, parent: DataFrame, on: Mapping[str, str],
                     distinct: bool = False) -> DataFrame:
    """Child rows whose key matches no parent row; a NULL key never matches.

    ``on`` maps child to parent columns.  A left anti join: Spark broadcasts a
    small parent and splits skewed child partitions of a sort-merge join.
    With ``distinct``, one row per distinct non-NULL orphan key is returned.
    """
    child_keys = {c: _match_key(child, c) for c in on}
    parent_keys = parent.select(*[_match_key(parent, p).alias(f"_p{i}")
                                  for i, p in enumerate(on.values())])
    if distinct:
        child = (child.where(all_present(list(on)))
                      .groupBy(*[k.alias(f"_c{i}") for i, k in enumerate(child_keys.values())])
                      .agg(*[F.min(c).alias(c) for c in on]))
        cond = [F.col(f"_c{i}") == parent_keys[f"_p{i}"] for i in range(len(on))]
        return child.join(parent_keys, cond, "left_anti").select(*on)
    cond = [child_keys[c] == parent_keys[f"_p{i}"] for i, c in enumerate(on)]
    return child.join(parent_keys, cond, "left_anti")


def check_formula(df: DataFrame, actual: str, expected: Column, expected_name: str) -> DataFrame:
    """Rows whose amount is NULL, not positive, or unlike the formula's value."""
    a = F.col(actual)
    return (df.withColumn(expected_name, expected)
              .where(a.isNull() | (a <= 0) | F.coalesce(a != F.col(expected_name), F.lit(False))))


def check_forbidden_pattern(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose value matches a LIKE pattern (ignoring case)."""
    return df.where(F.col(col).ilike(pattern))


def blank(col: str) -> Column:
    """NULL, empty or only spaces."""
    return F.col(col).isNull() | (F.rtrim(F.col(col)) == F.lit(""))


def check_not_blank(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = None
    for c in cols:
        cond = blank(c) if cond is None else cond | blank(c)
    return df.where(cond)


def check_forbidden_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Rows still holding a value that should have been mapped away."""
    return df.where(ci(F.col(col)).isin([v.upper() for v in values]))


def with_group_size(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add the number of rows sharing each row's key (text ignoring case).

    An aggregate joined back on the key, so a hot key is counted map-side
    rather than buffered in one window partition.
    """
    match = [_match_key(df, k).alias(f"_g{i}") for i, k in enumerate(keys)]
    keyed = df.select("*", *match)
    sizes = keyed.groupBy(*[f"_g{i}" for i in range(len(keys))]).agg(F.count(F.lit(1)).alias(name))
    cond = [keyed[f"_g{i}"].eqNullSafe(sizes[f"_g{i}"]) for i in range(len(keys))]
    return keyed.join(sizes, cond, "left").select(*df.columns, name)


def explode_issues(df: DataFrame, issues: Mapping[str, Column], columns: Sequence[str],
                   name: str = "issue") -> DataFrame:
    """One output row per input row and issue it has, in a single pass."""
    labels = F.array(*[F.when(cond, F.lit(label)) for label, cond in issues.items()])
    return (df.select(*columns, F.filter(labels, lambda x: x.isNotNull()).alias("_issues"))
              .select(*columns, F.explode("_issues").alias(name)))
