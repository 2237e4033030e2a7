"""Columns of the caller's own survive, whatever the stages call their helpers."""

import pytest
from pyspark.sql import functions as F

from strata.llm.mixing import sample_mixture
from strata.llm.personal_data import personal_spans, redact
from strata.llm.simhash import drop_near_duplicates

# The address is made up for the test.
TEXTS = ["write to ann@example.org about the river", "old trees stand over the stones again", "old trees stand over the stones again"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    return rows.select("*", *[F.concat(F.lit("own"), "doc_id").alias(c) for c in ("_row", "__row", "spans", "Base", "_text", "given")])


@pytest.mark.parametrize("stage", [redact, drop_near_duplicates, sample_mixture])
def test_own_columns_stay(docs, stage):
    kept = stage(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert rows and all(row[c] == f"own{row['doc_id']}" for row in rows for c in docs.columns[5:])


def test_spans_replace_columns_of_their_names(docs):
    found = personal_spans(docs)
    assert found.columns == [c for c in docs.columns if c not in ("spans", "Base")] + ["base", "spans"]
    assert [len(r["base"]) for r in found.orderBy("doc_id").collect()] == [1, 0, 0]
