"""Similarity join of documents on word n-grams, with Bayesian pruning of candidates.

Documents with the same set of n-grams form one text. Texts that agree in one
band of their MinHash signature meet in a bucket. There, pairs are compared a few
MinHash values at a time, and a pair is dropped as soon as the posterior chance
that its Jaccard similarity reaches the threshold falls below a tolerance. The
remaining pairs are verified on their full n-gram sets.

A bucket with many texts is cut into blocks, and every two blocks meet in a task
of their own. Tasks return one row per text, not per pair: the number of its
links and one text it is connected to.
"""

from __future__ import annotations

from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from areastats.llm.components import components
from areastats.sources.sinks import stage
from areastats.sources.tables import Tables

WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-4  # largest chance of losing a pair at a comparison step

BANDS, BAND_VALUES = 16, 4  # a pair at 0.8 shares no band with chance 0.0002
VALUES, STEP = 128, 16  # MinHash values in all, and compared at a time
BLOCK = 512  # texts of one bucket that meet in one task at a time
ROWS_PER_GROUP = 2_000

_MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one run, one without words has none."""
    tokens = (text or "").lower().encode("utf-8", "replace").split()
    h = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    n = len(h) - words + 1
    if n < 1:
        h, n = np.concatenate((h, np.zeros(-n + 1, np.uint64))), min(len(h), 1)
    mixed = np.zeros(n, np.uint64)
    for k in range(words):
        mixed = (mixed ^ h[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(hashes: np.ndarray) -> np.ndarray:
    """MinHash values: the upper half of the smallest product with each multiplier."""
    least = np.full(VALUES, np.iinfo(np.uint64).max)
    for i in range(0, len(hashes), 1024):
        np.minimum(least, (_MULTIPLIERS[:, None] * hashes[i : i + 1024]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


@lru_cache(maxsize=8)
def least_matches(threshold: float, tolerance: float) -> list[int]:
    """Fewest equal values after each step at which a pair may still reach the threshold.

    With a uniform prior, the similarity after m equal values of n follows a Beta
    distribution, whose upper tail is a binomial sum.
    """
    out = []
    for n in range(STEP, VALUES + 1, STEP):
        tail, m = (1 - threshold) ** (n + 1), 0
        while tail < tolerance:
            m += 1
            tail += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def similar_pairs(signatures: np.ndarray, sets: list[np.ndarray], a: np.ndarray, b: np.ndarray, threshold: float, tolerance: float):
    """Those of the pairs ``(a[i], b[i])`` whose sets have Jaccard similarity ``threshold`` or more."""
    equal = np.zeros(len(a), np.int64)
    for step, least in enumerate(least_matches(threshold, tolerance)):
        part = signatures[:, step * STEP : (step + 1) * STEP]
        equal += (part[a] == part[b]).sum(axis=1)
        keep = equal >= least
        a, b, equal = a[keep], b[keep], equal[keep]
    if not len(a):
        return a, b
    # Common n-grams of all remaining texts at once: a product of 0/1 matrices over the n-grams that two or more hold.
    left, place = np.unique(np.concatenate((a, b)), return_inverse=True)
    sizes = np.array([len(sets[i]) for i in left])
    _, gram, count = np.unique(np.concatenate([sets[i] for i in left]), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(left)), sizes), count[gram] > 1
    owner, gram = owner[shared], (np.cumsum(count > 1) - 1)[gram[shared]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    common = np.zeros((len(left), len(left)), np.float32)
    for first in range(0, int(gram[-1]) + 1 if len(gram) else 0, 4096):
        i, j = np.searchsorted(gram, (first, first + 4096))
        held = np.zeros((len(left), 4096), np.float32)
        held[owner[i:j], gram[i:j] - first] = 1
        common += held @ held.T
    x, y = place[: len(a)], place[len(a) :]
    both = common[x, y]
    keep = both >= threshold * (sizes[x] + sizes[y] - both) - 1e-6
    return a[keep], b[keep]


def _linked(rows: pd.DataFrame, band: int, across: bool, threshold: float, tolerance: float) -> pd.DataFrame:
    """Links of the texts in one bucket block, or between its two blocks."""
    n = len(rows)
    a, b = np.triu_indices(n, 1)
    if across:
        side = rows["side"].to_numpy()
        apart = side[a] != side[b]
        a, b = a[apart], b[apart]
    signatures = np.frombuffer(b"".join(rows["signature"]), np.uint32).reshape(n, VALUES)
    a, b = similar_pairs(signatures, [np.frombuffer(s, np.uint64) for s in rows["grams"]], a, b, threshold, tolerance)
    # A pair that meets in several buckets counts in the first of them.
    keys = np.stack(rows["keys"].to_numpy())
    first = ((keys[a] == keys[b]) & (keys[a] != 0)).argmax(axis=1) == band
    a, b = a[first], b[first]
    ids, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
    links = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
    root, before = ids.copy(), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
    return pd.DataFrame({"node": ids, "root": root, "links": links.astype(np.int64)})[links > 0]


def join_similar(docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """``doc_id, class_id, text_id, n_links, first`` for every row, and the row itself as the struct ``row``.

    ``n_links``: other documents with similarity ``threshold`` or more, copies
    included. ``class_id``: the smallest doc_id among all documents connected by
    such links; ``text_id``: the smallest among those with the same n-grams; both
    are null if none of them has a doc_id. ``first``: true for one row of each
    class, with the smallest doc_id. A text without words (null, empty, blank) is
    linked to nothing. A repeated row counts as a copy. Rows are told apart by a
    number of their own, so doc_id may be null or stand for several texts.
    """

    @F.pandas_udf("content: binary, bands: array<long>")
    def banded(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            grams = shingles(text)
            if not len(grams):
                out.append((None, None))
                continue
            values = signature(grams)[: BANDS * BAND_VALUES].reshape(BANDS, BAND_VALUES)
            out.append((xxh3_64_intdigest(grams.tobytes()).to_bytes(8) + grams[:1].tobytes(), [xxh3_64_intdigest(v.tobytes(), i) >> 1 for i, v in enumerate(values)]))
        return pd.DataFrame(out, columns=["content", "bands"])

    signed = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", F.struct("*").alias("row"), banded("text").alias("s"))
    own = F.concat(F.lit("row "), F.col("row_id").cast("string")).cast("binary")
    signed = stage(signed.select("row_id", "doc_id", "row", F.coalesce("s.content", own).alias("content"), "s.bands"), "signed")
    head = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id")).alias("head")
    texts = signed.groupBy("content").agg(head, F.count("*").alias("copies"), F.min_by("bands", "row_id").alias("bands"))
    # Nodes are numbered in the order of their doc_id, so the smallest node of a class has its smallest doc_id.
    order = ["head.no_id", "head.doc_id", "head.row_id"]
    texts = texts.repartitionByRange(*order).sortWithinPartitions(*order).select(
        F.monotonically_increasing_id().alias("node"), "content", F.col("head.doc_id").alias("text_id"), F.col("head.row_id").alias("head"), "copies", "bands"
    )
    texts = stage(texts, "texts")

    # Buckets with the same members are one bucket: near copies share most of their bands.
    placed = texts.select("node", F.posexplode("bands").alias("band", "key"))
    members = placed.groupBy("band", "key").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("node")).alias("who")).where("members > 1")
    buckets = stage(members.groupBy("members", "who").agg(F.min(F.struct("band", "key")).alias("b")).select("b.*", "members"), "buckets")
    own_buckets = placed.join(buckets, ["band", "key"]).groupBy("node").agg(F.collect_list(F.struct("band", "key", "members")).alias("buckets"))
    blocks = F.ceil(F.col("members") / BLOCK)
    groups = -(-(buckets.agg(F.sum(F.col("members") * blocks)).first()[0] or 1) // ROWS_PER_GROUP)

    asked = own_buckets.join(texts.select("node", "head", "copies"), "node")
    whole = asked.join(signed.select(F.col("row_id").alias("head"), F.col("row.text").alias("text")), "head")

    @F.pandas_udf("signature: binary, grams: binary")
    def signed_again(texts: pd.Series) -> pd.DataFrame:
        grams = [shingles(t) for t in texts]
        return pd.DataFrame({"signature": [signature(g).tobytes() for g in grams], "grams": [g.tobytes() for g in grams]})

    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.coalesce(
        F.get(F.filter("buckets", lambda b: b["band"] == i), F.lit(0))["key"], F.lit(0)))
    sent = whole.select("node", "copies", keys.alias("keys"), signed_again("text").alias("s"), F.explode("buckets").alias("bucket"))
    sent = sent.select("node", "copies", "keys", "s.*", "bucket.*").withColumn("side", F.pmod(F.xxhash64("node"), blocks))
    sent = sent.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    sent = sent.withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")}).drop("other")
    sent = sent.withColumn("group", F.pmod(F.xxhash64("band", "key", "low", "high"), F.lit(groups)))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = [
            _linked(bucket.reset_index(drop=True), band, low != high, threshold, tolerance)
            for (band, _, low, high), bucket in rows.groupby(["band", "key", "low", "high"], sort=False) if len(bucket) > 1
        ]
        return pd.concat(out) if out else pd.DataFrame({"node": [], "root": [], "links": []})

    found = stage(sent.groupBy("group").applyInPandas(compare, "node long, root long, links long"), "links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    roots = roots.join(texts.select(F.col("node").alias("root"), F.col("text_id").alias("class_id")), "root")
    classes = texts.drop("bands").join(links, "node", "left").join(roots, "node", "left")
    return signed.select("row_id", "doc_id", "row", "content").join(classes, "content").select(
        "doc_id",
        F.coalesce("class_id", "text_id").alias("class_id"),
        "text_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        ((F.col("row_id") == F.col("head")) & (F.coalesce("root", "node") == F.col("node"))).alias("first"),
        "row",
    )


def join_document_table(spark: SparkSession, folder: str) -> DataFrame:
    """The similarity join of the ``documents`` table at five words and 0.8."""
    return join_similar(Tables(spark, folder)["documents"]).select("doc_id", "class_id", "text_id", "n_links")
