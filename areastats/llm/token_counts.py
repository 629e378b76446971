"""Token counts of documents with a cache of counts by content.

A count depends only on the content and the tokenizer, so the cache table holds
one row per digest of both. A run joins its documents to the cache, encodes each
distinct missing content once, and appends the new counts; the next run over a
grown collection encodes only what is new.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.llm.tokenizer_words import tokenizer_path, word_ids
from areastats.sources.sinks import read_table
from areastats.sources.tables import Tables, work_dir

CACHE_COLUMNS = "digest binary, tokenizer binary, n_tokens long"


def tokenizer_version(path: str) -> bytes:
    """Digest of the tokenizer file: a changed vocabulary never meets old counts."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).digest()[:16]


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document's whole text.

    ``tokenizer`` is the path of a ``tokenizers`` file, readable on every
    executor; ``cache`` the folder of the cache table, made when missing. A null
    text counts as empty (0 tokens); repeated rows each keep their own row. The
    byte-level tokenizer changes nothing before it encodes, so the normalised
    content is the text with null as empty. ``over_limit``: more than ``limit``
    tokens.

    A rerun after a stop may append a digest twice; both rows hold the same
    count and are merged when read.
    """
    spark = docs.sparkSession
    version = F.lit(tokenizer_version(tokenizer))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")

    asked = texts.select(digest, "text")
    stored = read_table(spark, cache)
    if stored is not None:
        known = stored.where(F.col("tokenizer") == version).select("digest")
        asked = asked.join(known, "digest", "left_anti")
    misses = asked.dropDuplicates(["digest"])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = word_ids(tokenizer)
        for batch in batches:
            yield pd.DataFrame({"digest": batch["digest"], "n_tokens": [len(ids.ids(t)) // 4 for t in batch["text"]]})

    new = misses.mapInPandas(encode, "digest binary, n_tokens long")
    new.select("digest", version.alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)

    counts = (
        spark.read.schema(CACHE_COLUMNS).parquet(cache)
        .where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    )
    return (
        texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), digest)
        .join(counts, "digest")
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the ``documents`` table by the 50k byte-level vocabulary, from a new cache."""
    return count_tokens(
        Tables(spark, folder)["documents"], tokenizer_path("byte_bpe_50k.json"), os.path.join(work_dir(spark, "token-counts"), "cache")
    )
