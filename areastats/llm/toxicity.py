"""Toxicity scores from gradient-boosted trees over dense text features.

A lexicon holds words much more frequent in toxic documents than in others. The
labelled rows are dealt into folds, and the features of a fold use a lexicon
learned from the other folds, so the trees see it as it will be on new text. New
text gets the lexicon of all folds. The last fold trains no tree: it fits an
isotonic curve from the trees' raw score to the share of toxic documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.llm.sampling import drawn
from areastats.sources.sinks import stage
from areastats.sources.tables import Tables

# Address forms of the reader in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes".split())
NEAR_WORDS = 5

TRAINING_ROWS = 30_000  # labelled rows used, chosen by a hash when there are more
FOLDS = 5
LEXICON_WORDS = 200
MIN_TOXIC_DOCUMENTS = 5
MIN_LOG_ODDS = 2.0

_MARKS = {ord(c): " " for c in "\t\n\r.,;:!?\"'()[]{}<>|/\\*&%$#@=+~^`_-–—…“”„‘’«»¡¿"}
_OBFUSCATED = re.compile(r"[^\W\d_][0-9@$*!#%+]+[^\W\d_]")
_CAPITALS = bytes(range(65, 91))
_SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def text_features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """Densities per word or byte; all zero for a null or empty text."""
    if not text:
        return [0.0] * 8
    raw = text.encode()
    words = text.lower().translate(_MARKS).split()
    hits = [i for i, w in enumerate(words) if w in lexicon]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in hits)
    n = max(len(words), 1)
    return [
        len(hits) / n,
        float(min(len(hits), 20)),
        float(len({words[i] for i in hits})),
        near / n,
        1 - len(raw.translate(None, _CAPITALS)) / len(raw),
        1 - len(raw.translate(None, _SIGNS)) / len(raw),
        text.count("!") / n,
        len(_OBFUSCATED.findall(text)) / n,
    ]


def features(lexicons: list[frozenset[str]], which: Column) -> Column:
    """The features of column ``text`` as a vector, by the lexicon at place ``which``."""

    @F.pandas_udf("array<double>")
    def dense(texts: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([text_features(t, lexicons[i]) for t, i in zip(texts, places, strict=True)])

    return array_to_vector(dense("text", which))


@dataclass
class ToxicityModel:
    """``trees`` and ``curve`` are None where the labels could not train them; then every score is ``prior``."""

    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    curve: IsotonicRegressionModel | None
    prior: float

    def margins(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with ``features``) and the trees' raw score as ``margin``."""
        return self.trees.transform(rows).withColumn("margin", vector_to_array("rawPrediction")[1])

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id, score`` (0 to 1) for every row, and the row itself as the struct ``row``."""
        docs = docs.select("doc_id", "text", F.struct("*").alias("row"))
        if self.trees is None:
            return docs.select("doc_id", F.lit(self.prior).alias("score"), "row")
        docs = docs.withColumn("features", features([self.lexicon], F.lit(0)))
        rows = self.curve.transform(self.margins(docs).select("doc_id", "margin", "row"))
        return rows.select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("score"), "row")


def with_families(rows: DataFrame) -> DataFrame:
    """``rows`` with their distinct ``words``, a ``family`` and its ``fold``.

    Near copies share their rare words, and mostly the long word with the
    smallest hash too, which names their family. A family lies in one fold.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    long_word = F.array_min(F.transform(F.filter("words", lambda w: F.length(w) > 7), lambda w: F.xxhash64(w)))
    rows = rows.withColumn("words", words).withColumn("family", F.coalesce(long_word, F.xxhash64("text")))
    return rows.withColumn("fold", F.pmod(F.xxhash64("family"), F.lit(FOLDS)).cast("int"))


def learn_lexicons(rows: DataFrame) -> list[frozenset[str]]:
    """For each fold, the words whose document frequency is much higher among toxic rows of the other folds; last, of all folds.

    Toxic documents of one family count once for each word.
    """
    toxic_family = F.when(F.col("label") == 1, F.col("family"))
    by_fold = (
        rows.select("label", "family", "fold", F.explode("words").alias("word")).where("length(word) > 1")
        .groupBy("word", "fold").agg(F.countDistinct(toxic_family).alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    totals = rows.groupBy("fold").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).collect()

    def without(fold: int) -> Column:
        share = {}
        for kind in ("toxic", "clean"):
            total = sum(t[kind] for t in totals if t["fold"] != fold)
            share[kind] = (F.sum(F.when(F.col("fold") != fold, F.col(kind)).otherwise(0)) + 0.5) / max(total, 1.0)
        toxic = F.sum(F.when(F.col("fold") != fold, F.col("toxic")).otherwise(0))
        return F.struct(F.lit(fold).alias("left_out"), toxic.alias("toxic"), F.log(share["toxic"] / share["clean"]).alias("odds"))

    counts = by_fold.groupBy("word").agg(F.array(*map(without, range(FOLDS + 1))).alias("counts")).select("word", F.inline("counts"))
    best_first = Window.partitionBy("left_out").orderBy(F.desc(F.col("odds") * F.log1p("toxic")), "word")
    best = counts.where((F.col("toxic") >= MIN_TOXIC_DOCUMENTS) & (F.col("odds") >= MIN_LOG_ODDS))
    best = best.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= LEXICON_WORDS).collect()
    return [frozenset(r["word"] for r in best if r["left_out"] == fold) for fold in range(FOLDS + 1)]


def train(docs: DataFrame, labels: DataFrame, use: Column | None = None, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0/1).

    Null labels and texts are left out, and so are rows where ``use`` (a
    condition on doc_id) is false. At most about ``rows`` labelled rows are used.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("double").alias("label")).where("label is not null")
    labels = labels.where(use) if use is not None else labels
    sample = docs.select("doc_id", "text").join(labels.where(drawn("doc_id", rows, labels.count())), "doc_id").where("text is not null")
    # One row per text: copies of one document would make its own words look typical of a label.
    sample = sample.groupBy("text").agg(F.max("label").alias("label"))
    sample = stage(with_families(sample), "toxicity-sample")
    lexicons = learn_lexicons(sample)
    model = ToxicityModel(lexicons[-1], None, None, sample.agg(F.avg("label")).first()[0] or 0.0)
    ready = stage(sample.select("label", "fold", features(lexicons, F.col("fold")).alias("features")), "toxicity-features")
    for_trees, for_curve = ready.where(F.col("fold") < FOLDS - 1), ready.where(F.col("fold") == FOLDS - 1)
    if any(part.select("label").distinct().count() < 2 for part in (for_trees, for_curve)):
        return model
    model.trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, minInstancesPerNode=5, seed=1).fit(for_trees)
    points = model.margins(for_curve).groupBy("margin").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("rows"))
    model.curve = IsotonicRegression(featuresCol="margin", weightCol="rows").fit(points)
    return model


def score_document_table(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of the ``documents`` table.

    Rows whose checksum of doc_id has remainder 2 of 4 are held out: their labels train nothing.
    """
    tables = Tables(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(tables["documents"], tables["labels"], ~held_out)
    scores = model.score(tables["documents"])
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
