"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame that is
written and read again before the next one. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.llm import mixing, near_duplicates, packing, secrets, toxicity
from areastats.llm.tokenizer_words import tokenizer_path
from areastats.sources.sinks import stage
from areastats.sources.tables import Tables

TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below ``TOXIC``; all of them if the labels could train no model."""
    model = toxicity.train(docs, Tables(spark, folder)["labels"])
    if model.trees is None:
        return docs
    return model.score(docs).where(F.col("score") < TOXIC).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return near_duplicates.join_similar(docs).where("first").select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, with each secret in its text replaced by a mark."""
    clean = secrets.scan(docs, secrets.train_on_texts(docs)).select("row.*", F.struct("redacted").alias("_clean"))
    text = F.col("_clean.redacted")
    return clean.withColumns({"text": text, "n_chars": F.char_length(text).cast("long")}).drop("_clean")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    # Rows are told apart by a written number: doc_id may be null or stand for several texts.
    rows = stage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    times = mixing.mix(rows, carried=("_row",)).where("times > 0").select("_row", F.col("times").cast("int").alias("_times"))
    return rows.join(times, "_row").withColumn("_times", F.explode(F.sequence(F.lit(1), "_times"))).drop("_row", "_times")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents with their places in sequences of 4,096 tokens."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", hide_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is written under the shared checkpoint folder."""
    docs = Tables(spark, folder)["documents"]
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
