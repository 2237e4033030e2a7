"""Each operator over the tables of a folder, as functions of ``(spark, source_dir)``.

Tables are Parquet: ``documents`` (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``), ``labels`` (``doc_id``, ``quality``, ``toxic``) and ``embeddings``
(``vec_id``, ``embedding``).  Vocabulary files come from the folder named by the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import fertility, mixing, packing, passages, personal_data, range_join, simhash, stream_bpe, toxicity, trie_counts
from strata.llm.vocabulary import WORD_BPE_FILE

SEQUENCE_TOKENS = 2048
TOXIC_SCORE = 0.7
SHINGLE_WORDS, FINGERPRINT_BITS = 4, 4


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, whose labels no model sees."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(3)) == 1


def score_toxicity(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    labels = table(spark, source_dir, "labels").where(~held_out())
    return toxicity.toxicity_scores(docs, labels, table(spark, source_dir, "documents"))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score, decision and evidence of every document."""
    docs = table(spark, source_dir, "documents")
    return score_toxicity(spark, docs, source_dir).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "evidence")


def document_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sampling probability of every document for tempered token shares."""
    return mixing.mixing_probabilities(table(spark, source_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_near_duplicates(table(spark, source_dir, "documents"), SHINGLE_WORDS, FINGERPRINT_BITS)


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data found in every document."""
    found = personal_data.personal_spans(table(spark, source_dir, "documents"))
    return found.select(
        "doc_id", *[F.expr(f"cast(size(filter(base, x -> x.kind = '{kind}')) as long)").alias(f"n_{kind}")
                    for kind in personal_data.KINDS],
        F.sha2(personal_data.joined_spans("base"), 256).alias("base_sha256"),
        personal_data.joined_spans("spans").alias("spans"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in training sequences."""
    return packing.pack_documents(table(spark, source_dir, "documents"), vocabulary(WORD_BPE_FILE), SEQUENCE_TOKENS)


def vocabulary_fertility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality rules on every document's words and tokens."""
    return fertility.fertility_rules(table(spark, source_dir, "documents"), vocabulary("piece_bpe_32k.model"),
                                     vocabulary("byte_bpe_50k.tiktoken"))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return range_join.cosine_near_duplicates(table(spark, source_dir, "embeddings"))


def unigram_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unigram token count of every document."""
    return trie_counts.unigram_token_counts(table(spark, source_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of fifty or more words that documents share."""
    return passages.repeated_passages(table(spark, source_dir, "documents"))


def encoded_and_decoded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    path = vocabulary(WORD_BPE_FILE)
    decoded = stream_bpe.decode_texts(stream_bpe.encode_texts(table(spark, source_dir, "documents"), path), path)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
