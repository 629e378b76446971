"""Language identification: the family first, then the language within it.

Closely related languages differ in few letter sequences, which a model over
all languages drowns out. So one set of linear support vector machines tells
families apart, and another, for each pair of languages in one family, decides
within it by votes.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.llm.sampling import drawn
from areastats.sources.sinks import stage
from areastats.sources.tables import Tables

# Families of common ISO 639-1 codes. A language outside the list is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is fy lb af".split(),
    "romance": "fr es it pt ro ca gl oc".split(),
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk".split(),
    "finnic": "fi et".split(),
    "turkic": "tr az kk uz".split(),
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes}

FEATURES = 2048
TEXTS_PER_LANGUAGE = 400  # training texts, chosen by a hash when there are more


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """True at the code point of every letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_profile(text: str | None) -> np.ndarray | None:
    """Hashed counts of two and three letters in a row (word borders included), of length 1; None without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    known = _letters()[codes]
    if not known.any():
        return None
    codes = np.concatenate(([0], np.where(known, codes, 0), [0])).astype(np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)
    triples = pairs[:-1] * np.uint32(0xC2B2AE35) + codes[2:] * np.uint32(0x27D4EB2F)
    counts = np.bincount(pairs[(codes[:-1] | codes[1:]) > 0] >> 21, minlength=FEATURES)
    counts = np.sqrt(counts + np.bincount(triples[codes[1:-1] > 0] >> 21, minlength=FEATURES))
    return counts / np.linalg.norm(counts)


def train(docs: DataFrame, use: Column | None = None, per_language: int = TEXTS_PER_LANGUAGE) -> dict:
    """``{group: [(a, b, weights, bias), ...]}``: one machine for each pair of families and of languages in a family.

    Group ``""`` holds the families. Learns from about ``per_language`` texts of
    every non-null ``lang``; rows where ``use`` is false take no part.
    """
    rows = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    rows = rows.where(use) if use is not None else rows
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    keep = F.lit(False)
    for lang, n in counts.items():
        keep = keep | ((F.col("lang") == lang) & drawn("doc_id", per_language, n))

    @F.pandas_udf("array<double>")
    def profile(texts: pd.Series) -> pd.Series:
        return pd.Series([letter_profile(t) for t in texts])

    sample = stage(rows.where(keep).select("lang", profile("text").alias("profile")).where("profile is not null"), "language-sample")
    sample = sample.select("lang", array_to_vector("profile").alias("features"))
    families: dict[str, list[str]] = {}
    for lang in sorted(counts):
        families.setdefault(FAMILY.get(lang, lang), []).append(lang)

    def machine(a: list[str], b: list[str]) -> tuple[np.ndarray, float]:
        pair = sample.where(F.col("lang").isin(a + b)).withColumn("label", F.col("lang").isin(b).cast("double"))
        if pair.select("label").distinct().count() < 2:
            return np.zeros(FEATURES), 0.0
        fitted = LinearSVC(maxIter=15, regParam=1e-4, standardization=False).fit(pair)
        return fitted.coefficients.toArray(), fitted.intercept

    model = {"": [(a, b, *machine(families[a], families[b])) for a, b in combinations(families, 2)]}
    for family, langs in families.items():
        model[family] = [(a, b, *machine([a], [b])) for a, b in combinations(langs, 2)]
    return {"families": families, "machines": model}


def _vote(names: list[str], machines: list, profile: np.ndarray) -> tuple[str, float]:
    """The name with most votes (ties: the larger sum of margins), and how sure its closest pair is."""
    votes, sure = {n: 0.0 for n in names}, {n: 1.0 for n in names}
    for a, b, weights, bias in machines:
        chance = 1 / (1 + np.exp(-2 * float(np.clip(weights @ profile + bias, -20, 20))))
        for name, p in ((a, 1 - chance), (b, chance)):
            votes[name] += (p >= 0.5) + 1e-3 * p
            sure[name] = min(sure[name], p)
    best = max(names, key=votes.get)
    return best, sure[best]


def predict(docs: DataFrame, model: dict) -> DataFrame:
    """``doc_id, lang_pred, score`` from the whole text of every row.

    Texts that are null or hold no letter are ``und`` with score 0; so is
    everything if the model learned no language.
    """
    families, machines = model["families"], model["machines"]

    @F.pandas_udf("lang_pred: string, score: double")
    def language(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            profile = letter_profile(text) if families else None
            if profile is None:
                out.append(("und", 0.0))
                continue
            family, first = _vote(list(families), machines[""], profile)
            lang, second = _vote(families[family], machines[family], profile)
            out.append((lang, first * second))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return docs.select("doc_id", language("text").alias("p")).select("doc_id", "p.*")


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of the ``documents`` table.

    Rows whose checksum of doc_id has remainder 2 of 4 are held out: the model learns nothing from them.
    """
    docs = Tables(spark, folder)["documents"]
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return predict(docs, train(docs, ~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
