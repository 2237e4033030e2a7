"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept, written as Parquet
and read again, and returns those it keeps; the last returns packed sequences.

Stages look at rows, not ids: a row with a null or repeated id is judged by its
own text, and further columns are carried along.  Null and empty texts are not
toxic, are near-duplicates of each other, hold no personal data, and carry no
tokens, so mixing leaves them out.  Of repeated rows one stays.  An empty table
gives no rows.
Run it with ``run(spark, source_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import mixing, packing, personal_data, queries, simhash
from strata.llm.groups import free_name
from strata.llm.vocabulary import WORD_BPE_FILE
from strata.sources.materialize import store, store_keyed


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; null and empty texts stay."""
    row = free_name(docs, "_row")
    rows = store_keyed(docs, row)
    scores = queries.score_toxicity(spark, rows.withColumn("doc_id", F.col(row)), sf_dir)
    rejected = scores.where(F.col("score") >= queries.TOXIC_SCORE).select(F.col("doc_id").alias(row))
    return rows.join(rejected, row, "left_anti").drop(row)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group; all texts without words are one group."""
    return simhash.drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.FINGERPRINT_BITS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind; null texts stay null."""
    return personal_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with tempered token shares of sources, languages and topics; texts without words are left out."""
    return mixing.sample_mixture(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every token of the remaining documents, placed into sequences."""
    return packing.pack_documents(docs, queries.vocabulary(WORD_BPE_FILE), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents; return the packed sequences."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
