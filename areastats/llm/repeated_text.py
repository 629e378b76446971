"""Removal of long byte strings that occur earlier in the collection.

Equal strings are found as a suffix array finds them, by bucket refinement:
positions start in buckets of equal 4-byte strings, and buckets of twice the
length follow from the bucket of a position and that of a later offset, until
they stand for ``LENGTH`` bytes. A bucket's identifier is a digest of its
string, so every task gives the same one and nothing is numbered centrally.

Sending every position of the collection through a shuffle would take many times
its size. So each window of ``LENGTH`` bytes is represented by the 32-byte
bucket with the smallest identifier in it. Neighbouring windows mostly share
theirs and travel as one row, a run. Runs whose whole string is equal are
settled together; only runs that share their representative but differ
elsewhere, at the borders of repeated passages, are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.sources.sinks import stage
from areastats.sources.tables import Tables

LENGTH = 100
GRAM = 32
RUN = 128  # a run is written as first window * RUN + further windows; it has LENGTH - GRAM + 1 windows at most
NO_ID = -(1 << 63)  # join key of rows without a doc_id
SEGMENT = 1 << 22  # windows of one text handled at a time; a position fits the low bits of a bucket identifier


def _refine(bucket: np.ndarray, offset: int) -> np.ndarray:
    """Buckets of longer strings, from each position's bucket and that of a later offset."""
    pair = bucket[:-offset] * np.uint64(0x9E3779B97F4A7C15) + (bucket[offset:] ^ (bucket[offset:] >> np.uint64(31)))
    pair *= np.uint64(0xD6E8FEB86659FD93)
    return pair ^ (pair >> np.uint64(32))


def buckets(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket identifiers of the ``GRAM``-byte and the ``LENGTH``-byte string at each position."""
    wide = data.astype(np.uint64)
    b = wide[:-3] | wide[1:-2] << np.uint64(8) | wide[2:-1] << np.uint64(16) | wide[3:] << np.uint64(24)
    for offset in (4, 8, 16):
        b = _refine(b, offset)
    return b, _refine(_refine(b, GRAM), LENGTH - 2 * GRAM)


def runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``anchor, run, code`` of one text: representative, digest of the whole run, and its windows."""
    parts = []
    for start in range(0, len(data) - LENGTH + 1, SEGMENT):
        gram, window = buckets(data[start : start + SEGMENT + LENGTH - 1])
        low = np.uint64(SEGMENT * 2 - 1)
        least = (gram & ~low) | np.arange(len(gram), dtype=np.uint64)  # ties: the first position
        span = 1
        while span < LENGTH - GRAM + 1:
            step = min(span, LENGTH - GRAM + 1 - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        place = (least & low).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(place[1:] != place[:-1]) + 1))
        last = np.concatenate((first[1:], [len(place)])) - 1
        place = place[first]
        shape = ((last - first) * RUN + place - first).astype(np.uint64)
        run = _refine(np.stack((window[first], window[last] + shape), axis=1).ravel(), 1)[::2]
        parts.append((gram[place], run, (first + start) * RUN + last - first))
    return tuple(np.concatenate(p) for p in zip(*parts, strict=True)) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _met_before(keys: list[np.ndarray], doc_id: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Whether an earlier place in this batch already has the same keys.

    Such rows are settled; they need not meet the others, so a string that very
    many texts hold reaches its task once per batch.
    """
    order = np.lexsort((code, doc_id, *keys))
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    known = np.empty(len(order), bool)
    known[order] = (doc_id[order] != doc_id[head]) | (code[order] != code[head])
    return known


def _spread(known: np.ndarray, key: np.ndarray, doc_id: np.ndarray, code: np.ndarray) -> np.ndarray:
    """``key`` as signed integers, with settled rows dealt out evenly."""
    own = _refine(np.stack((doc_id.astype(np.uint64), code.astype(np.uint64)), axis=1).ravel(), 1)[::2]
    return np.where(known, own, key).view(np.int64)


def _run_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [(i, *runs(np.frombuffer(t.encode(), np.uint8))) for i, t in zip(batch["doc_id"], batch["text"], strict=True)]
        if not found:
            continue
        doc_id = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
        anchor, run, code = (np.concatenate([f[k] for f in found]) for k in (1, 2, 3))
        known = _met_before([run, anchor], doc_id, code)
        yield pd.DataFrame({"anchor": _spread(known, anchor, doc_id, code), "run": run.view(np.int64), "doc_id": doc_id, "code": code, "known": known})


def _window_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for i, text, codes in zip(batch["doc_id"], batch["text"], batch["codes"], strict=True):
            data, codes = np.frombuffer(text.encode(), np.uint8), np.asarray(codes)
            first, count = codes // RUN, codes % RUN + 1
            at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            found.append((np.full(len(at), i), buckets(data)[1][at], at))
        if not found:
            continue
        doc_id, window, at = (np.concatenate([f[k] for f in found]) for k in range(3))
        known = _met_before([window], doc_id, at)
        yield pd.DataFrame({"window": _spread(known, window, doc_id, at), "doc_id": doc_id, "code": at * RUN, "known": known})


def repeated_windows(texts: DataFrame) -> DataFrame:
    """``doc_id, code`` of all runs of windows whose string starts earlier too (``texts``: doc_id, text without nulls)."""
    rows = texts.select("doc_id", "text").where(F.octet_length("text") >= LENGTH).mapInPandas(_run_rows, "anchor long, run long, doc_id long, code long, known boolean")
    # The same order in both windows: one shuffle and one sort serve them.
    place = ("run", "doc_id", "code")
    same_anchor = Window.partitionBy("anchor").orderBy(*place).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same_run = Window.partitionBy("anchor", "run").orderBy("doc_id", "code")
    rows = rows.withColumn("mixed", F.first("run").over(same_anchor) != F.last("run").over(same_anchor))
    rows = rows.withColumn("repeated", F.col("known") | (F.rank().over(same_run) > 1))
    return stage(rows.where("repeated or mixed").select("doc_id", "code", "repeated"), "repeated-runs")


def _cut(text: str, codes: np.ndarray | None) -> tuple[int, int, int, bytes]:
    """Size, removed bytes, removed spans and what is left of one text."""
    raw = text.encode()
    if codes is None or not len(codes):
        return len(raw), 0, 0, raw
    codes = np.asarray(codes)
    edge = np.zeros(len(raw) + 1, np.int64)
    np.add.at(edge, codes // RUN, 1)
    np.add.at(edge, codes // RUN + codes % RUN + LENGTH, -1)
    gone = np.cumsum(edge[:-1]) > 0
    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return len(raw), int(gone.sum()), spans, np.frombuffer(raw, np.uint8)[~gone].tobytes()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every text as UTF-8 bytes.

    A byte goes if any ``LENGTH``-byte string over it also starts earlier: in a
    document with a smaller doc_id, or before it in the same one. Overlaps count,
    strings never cross documents, and the first occurrence stays. Null texts are
    empty; rows with one doc_id are one document that is listed more than once.
    Rows without a doc_id have no place in the order: they stay whole.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Shuffled once and read by both joins: on a key that is never null, neither join adds a filter of its own below the shuffle.
    by_id = texts.withColumn("key", F.coalesce("doc_id", F.lit(NO_ID))).repartition("key")
    settled = repeated_windows(texts.where("doc_id is not null"))
    unsettled = settled.where("not repeated").groupBy(F.col("doc_id").alias("key")).agg(F.collect_list("code").alias("codes"))
    windows = by_id.join(unsettled, "key").select("doc_id", "text", "codes").mapInPandas(
        _window_rows, "window long, doc_id long, code long, known boolean"
    )
    earlier = F.col("known") | (F.rank().over(Window.partitionBy("window").orderBy("doc_id", "code")) > 1)
    windows = windows.select("doc_id", "code", earlier.alias("repeated")).where("repeated")
    gone = settled.where("repeated").select("doc_id", "code").union(windows.select("doc_id", "code"))
    gone = gone.groupBy(F.col("doc_id").alias("key")).agg(F.collect_list("code").alias("codes"))

    @F.pandas_udf("n_bytes: long, n_removed: long, n_spans: long, kept: binary")
    def cut(texts: pd.Series, codes: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(t, c) for t, c in zip(texts, codes, strict=True)], columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return by_id.join(gone, "key", "left").select("doc_id", cut("text", "codes").alias("c")).select("doc_id", "c.*")


def clean_document_table(spark: SparkSession, folder: str) -> DataFrame:
    """What repeats leave of each row of the ``documents`` table, as a digest of the kept bytes."""
    left = remove_repeats(Tables(spark, folder)["documents"])
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
