"""Training rows of very large tables, and what happens without a model."""

import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from areastats.llm.sampling import drawn
from areastats.llm.tokenizer_words import tokenizer_path, word_ids


def test_a_draw_from_billions_of_rows_is_not_empty(spark):
    rows = spark.range(2_000_000)
    # The rows stand for one in 5,000 of a table of 10 billion.
    assert 0 < rows.where(drawn("id", 100_000, 10_000_000_000)).count() < 60
    assert rows.where(drawn("id", 100, 50)).count() == 2_000_000
    assert spark.range(0).where(drawn("id", 100, 0)).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (2, 0)]])
def test_labels_of_one_kind_drop_no_document(spark, tmp_path, labels):
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.concat(F.lit("some words about stones "), "id").alias("text"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 20


def test_ids_of_characters_that_python_does_not_know():
    path = tokenizer_path("word_bpe_49k.json")
    library, words = Tokenizer.from_file(path), word_ids(path)
    unknown = [c for c in map(chr, range(0x32000)) if unicodedata.category(c) == "Cn"]
    for c in unknown[::7] + ["\U00010d50", "🎉"]:
        text = f"ab{c}cd x"
        assert np.frombuffer(words.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
