"""Accept a column name or a ``Column`` wherever a column is expected."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(col) -> Column:
    return col if isinstance(col, Column) else F.col(col)
