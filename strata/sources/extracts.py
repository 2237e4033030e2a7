"""CSV source extracts.

Extracts are comma-separated text with one header row, bound to the
declared schema by position.  The source format has no quoting: a double
quote is an ordinary character, an empty field is NULL and surrounding
spaces are data.  ``read_extract`` fails on the first unparsable row;
``parse_lines`` instead checks raw lines one by one against any table's columns
and gives those that fail a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.schemas import BRONZE_DDL, column_names, schema_of

# The dialect of the source extracts, for both reading and writing.
EXTRACT_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": "",
    "escape": "",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Extracts with quoted text: empty text is "" and NULL is \N.
QUOTED_OPTIONS = EXTRACT_OPTIONS | {"quote": '"', "escape": '"', "nullValue": r"\N"}

CORRUPT_RECORD = "_corrupt_record"


def read_extract(spark: SparkSession, path: str, ddl: str, mode: str = "FAILFAST",
                 quoted: bool = False) -> DataFrame:
    """Read one extract with its declared schema, header skipped.

    ``FAILFAST`` only validates the columns a query reads; loaders write
    every column, so any malformed row fails the load.  ``PERMISSIVE`` keeps
    going and adds ``_corrupt_record``: the raw text of each row that did
    not parse (its fields are NULL), NULL for good rows.
    """
    schema = schema_of(ddl)
    reader = spark.read.options(**(QUOTED_OPTIONS if quoted else EXTRACT_OPTIONS)).option("mode", mode)
    if mode.upper() == "PERMISSIVE":
        schema = schema.add(CORRUPT_RECORD, "string")
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT_RECORD)
    return reader.schema(schema).csv(path)


def extract_rejects(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Rows of an extract that do not parse by the declared schema, with
    every declared column (NULL where a field did not parse) and the raw
    text.  All columns are kept: Spark refuses a scan that reads only the
    raw-text column."""
    rows = read_extract(spark, path, ddl, mode="PERMISSIVE")
    return rows.where(F.col(CORRUPT_RECORD).isNotNull())


def write_extract(df: DataFrame, path: str, quoted: bool = False, zipped_rows: int = 0) -> None:
    """Write a table as an extract in the source dialect, or with quoted text (one file per task).

    With ``zipped_rows`` the files are gzipped and hold at most so many rows: a
    gzipped file is read by one task, so it must stay small.
    """
    options = QUOTED_OPTIONS | {"emptyValue": '""'} if quoted else EXTRACT_OPTIONS
    if zipped_rows:
        options = options | {"compression": "gzip", "maxRecordsPerFile": str(zipped_rows)}
    df.write.mode("overwrite").options(**options).csv(path)


# Widths of text columns in characters, and the written form of the other types.
TEXT_WIDTH = 50
TEXT_WIDTHS = {"maintenance": 10}
WRITTEN = {"int": r"\A[+-]?[0-9]+\z", "bigint": r"\A[+-]?[0-9]+\z", "date": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
           "timestamp_ntz": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"}
EXPECTED = {"int": "an int integer", "bigint": "a bigint integer", "date": "a date like 2023-04-30",
            "timestamp_ntz": "a time like 2023-04-30 00:00:00"}


def _field_value(raw: Column, name: str, kind: str) -> tuple[Column, Column]:
    """The typed value of one field's text and, where it doesn't fit, the reason."""
    if kind == "string":
        width = TEXT_WIDTHS.get(name, TEXT_WIDTH)
        return F.when(raw != "", raw), F.when(F.length(raw) > width, F.lit(f"{name} longer than {width} characters"))
    value = F.when(raw != "", F.trim(raw).try_cast(kind))
    bad = (raw != "") & (~F.trim(raw).rlike(WRITTEN[kind]) | value.isNull())
    return value, F.when(bad, F.lit(f"{name} is not {EXPECTED[kind]}"))


def parse_lines(lines: DataFrame, ddl: str) -> DataFrame:
    """``lines`` with ``reason`` and the columns of ``ddl``, typed.

    One trailing carriage return is removed and ``line`` is split on every comma.
    A line is good when it has a field for each column and every field that isn't
    empty fits: integers in range, existing dates and times (spaces around these
    are ignored), and text of at most its column's width, which is taken as it
    stands.  Empty fields are NULL.  A line that fails has a ``reason`` and only
    NULL values; a good one has a NULL reason.  A pure projection: no shuffle.
    """
    columns = [(c.name, c.dataType.simpleString()) for c in schema_of(ddl)]
    fields = F.split(F.regexp_replace(F.col("line"), r"\r\z", ""), ",", -1)
    # Split each line once; the checks below read the staged fields.
    staged = lines.select("*", fields.alias("_fields")).select(
        *lines.columns, F.size("_fields").alias("_n"),
        *[F.try_element_at("_fields", F.lit(i + 1)).alias(f"_f{i}") for i in range(len(columns))])
    values = [_field_value(F.col(f"_f{i}"), name, kind) for i, (name, kind) in enumerate(columns)]
    size = F.when(F.col("_n") != len(columns), F.concat(F.lit(f"expected {len(columns)} fields, found "),
                                                        F.col("_n").cast("string")))
    reason = F.concat_ws("; ", size, *[problem for _, problem in values])
    checked = staged.withColumn("reason", F.when(reason != "", reason))
    return checked.select(*lines.columns, "reason", *[F.when(F.col("reason").isNull(), value).alias(name)
                                                      for (name, _), (value, _) in zip(columns, values)])


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Typed sales rows from raw extract lines, with rejected lines kept.

    ``lines`` has ``file_name``, ``line_no`` and ``line``; line 1 of each file
    is the header.  Rejected lines carry a reason and NULL fields.
    """
    ddl = BRONZE_DDL["crm_sales_details"]
    parsed = parse_lines(lines.where(F.col("line_no") > 1).select("file_name", "line_no", "line"), ddl)
    status = F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("rejected"))
    return parsed.select("file_name", "line_no", status.alias("status"), "reason", *column_names(ddl))


def read_sales_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the raw sales extract lines stored in ``source_dir``."""
    from strata.sources.tables import read_raw

    return parse_sales_lines(read_raw(spark, source_dir, "extract_lines"))


def extract_reject_summary(parsed: DataFrame) -> DataFrame:
    """Per extract file: data lines, loaded and rejected lines, and the
    rejected share -- a load-monitoring rollup of ``parse_sales_lines``."""
    rejected = F.col("status") == "rejected"
    return (parsed.groupBy("file_name")
                  .agg(F.count(F.lit(1)).alias("lines"),
                       F.count_if(~rejected).alias("loaded_lines"),
                       F.count_if(rejected).alias("rejected_lines"))
                  .withColumn("rejected_share",
                              F.col("rejected_lines").cast("double") / F.col("lines").cast("double")))
