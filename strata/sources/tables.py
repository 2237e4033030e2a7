"""Read the raw (bronze-shaped) tables from a folder of Parquet files.

Each table is one ``<name>.parquet`` file or folder under ``source_dir``.
The declared bronze schema is applied on read, so a file whose columns
drift from it fails loudly instead of changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.schemas import BRONZE_DDL, schema_of


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw source table with its declared schema."""
    reader = spark.read
    if name in BRONZE_DDL:
        reader = reader.schema(schema_of(BRONZE_DDL[name]))
    return reader.parquet(table_path(source_dir, name))


class RawTables:
    """Lazy access to the six raw tables of one folder, by attribute name."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in BRONZE_DDL or name == "extract_lines":
            return read_raw(self.spark, self.source_dir, name)
        raise AttributeError(name)
