"""Secrets in texts: candidates by form, false positives removed by a random forest.

Candidates are values that a key name assigns (``password = "..."``), of any
length; keys in a form that issuers document; and every run of 16 or more
letters, digits and ``_ - + /`` with a digit in it. A forest judges them by
length, changes between kinds of characters, how much common letter groups
cover, signs of a path and the words around them. Trained forests become plain column expressions, so a scan is one pass over
the texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.sources.sinks import stage
from areastats.sources.tables import Tables

CONTEXT = 48  # characters kept on each side

PASSWORD = r"(?<!com|by|sur|tres)pass(?:word|wd|phrase)?"
OTHER_KEY = r"(?:secret|token|api.?key|access.?key|private.?key|auth|bearer|credentials?)"
ASSIGNS = r"""["'\]]{0,2}[ \t]{0,16}(?:=>|:=|[=:])[ \t]{0,16}"""
KEY_NAMES = rf"""(?i)(?:{PASSWORD}|{OTHER_KEY})(?:\W{{0,5}}|{ASSIGNS}["']?)$"""
# Letter groups frequent in English, German, French and Spanish words.
COMMON_GROUPS = r"(?i)(tion|ment|ing|ion|the|and|ent|est|ung|ein|sch|ich|der|que|ado|les|con|er|en|es|an|on|re|in|th|te|ti|st|de|la)"

# Forms that issuers document; they also label findings without a reviewer.
ISSUED_KEY = r"(?:AKIA[0-9A-Z]{16}|ASIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}|sk_live_[A-Za-z0-9]{24,})"
ISSUED = f"^{ISSUED_KEY}$"

# In quotes, a password may hold blanks and other keys may not. Without quotes, a value ends at a blank or quote and
# leaves closing punctuation; a plain word after "secret: " is prose. The short look-behinds spare most places the long ones.
QUOTED = (
    rf"""(?<=["'])(?:(?<=(?i:{PASSWORD}){ASSIGNS}(["']))(?:(?!\1)[^\\\r\n]|\\.)++(?=\1)"""
    rf"""|(?<=(?i:{OTHER_KEY}){ASSIGNS}(["']))(?:(?!\2)[^\\\s]|\\\S)++(?=\2))"""
)
BARE = (
    rf"""(?<=[=:>"' \t])(?=[^\s"'])(?<=[=:>][ \t]{{0,16}}["']?)(?<=(?i:{PASSWORD}|{OTHER_KEY}){ASSIGNS}["']?)"""
    rf"""(?!(?<=(?i:{OTHER_KEY}):[ \t]{{1,16}}["']?)\p{{L}}++[.,;:!?)]*+(?:["'\s]|$))[^\s"']*[^\s"'.,;:)\]}}>]"""
)
RUN_START, RUN_END = "(?<![A-Za-z0-9_+/-])", "(?![A-Za-z0-9_+/-])"
RUN = r"(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+={0,2}"
CANDIDATE = f"{QUOTED}|{BARE}|{RUN_START}(?:{ISSUED_KEY}{RUN_END}|{RUN})"

TRAINING_FINDINGS = 100_000  # findings of each label that a forest learns from, about; more are drawn from at random
TREES, DEPTH = 10, 4


def _parts(text: Column) -> tuple[Column, Column]:
    """The candidates in ``text``, and the texts before, between and after them."""
    return F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), F.split(text, CANDIDATE, -1)


def finding_features(value: Column, before: Column, after: Column) -> list[Column]:
    """Numbers that describe a candidate and its neighbourhood."""
    length = F.length(value).cast("double")
    changes = F.regexp_count(value, F.lit(r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])"))
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)) / length
    return [
        length,
        changes / length,
        count("[0-9]"),
        count("[A-Z]"),
        count("[^0-9a-f]"),
        (length - F.length(F.regexp_replace(value, COMMON_GROUPS, ""))) / length,
        F.regexp_count(value, F.lit("/")).cast("double"),
        F.rlike(before, F.lit(r"[./@:]$")).cast("double"),
        F.rlike(before, F.lit(KEY_NAMES)).cast("double"),
        F.rlike(before, F.lit("[\"'=:]\\s?$")).cast("double"),
        F.rlike(after, F.lit(r"^[.@:/]\w")).cast("double"),
    ]


def findings(docs: DataFrame) -> DataFrame:
    """``doc_id, value, before, after`` of every candidate in the texts."""
    values, parts = _parts(F.col("text"))
    rows = docs.where(F.rlike("text", F.lit(CANDIDATE))).select("doc_id", values.alias("values"), parts.alias("parts"))
    rows = rows.select("doc_id", "parts", F.posexplode("values").alias("i", "value"))
    before, after = F.get("parts", F.col("i")), F.get("parts", F.col("i") + 1)
    return rows.select("doc_id", "value", F.right(before, F.lit(CONTEXT)).alias("before"), F.left(after, F.lit(CONTEXT)).alias("after"))


def label_findings(found: DataFrame) -> DataFrame:
    """``found`` with ``label`` 1 where the form is one that issuers document, or a key name assigns the value."""
    known = F.rlike("value", F.lit(ISSUED)) | (F.rlike("before", F.lit(KEY_NAMES)) & F.rlike("before", F.lit(f"(?s)[=:].{{0,23}}$|{ASSIGNS}[\"']?$")))
    return found.withColumn("label", known.cast("double"))


def train(labelled: DataFrame, per_label: int = TRAINING_FINDINGS) -> Callable[[Column], Column]:
    """A function from a finding's array of features to the chance that it is a secret, both as columns.

    ``labelled``: ``value, before, after, label`` (0 or 1). Of a label with more
    than ``per_label`` findings about that many are drawn, and they weigh as much
    as all. If only one label occurs, every finding gets it; without findings, 0.
    """
    features = F.array(*finding_features(F.col("value"), F.col("before"), F.col("after")))
    rows = stage(labelled.select("label", features.alias("features")), "secret-findings")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        only = max(counts, default=0.0)
        return lambda f: F.lit(only)
    share = F.when(F.col("label") == 1, min(1.0, per_label / counts[1.0])).otherwise(min(1.0, per_label / counts[0.0]))
    drawn = rows.where(F.rand(1) < share).select("label", array_to_vector("features").alias("features"), (1 / share).alias("weight"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, weightCol="weight").fit(drawn)
    return lambda f: sum(_chance(tree._call_java("rootNode"), f) for tree in forest.trees) / len(forest.trees)


def _chance(node, features: Column) -> Column:
    """A decision tree as nested conditions; a leaf gives the share of secrets among its training findings."""
    if node.subtreeDepth() == 0:
        stats = list(node.impurityStats().stats())
        return F.lit(stats[1] / sum(stats))
    split = node.split()
    goes_left = F.get(features, F.lit(split.featureIndex())) <= split.threshold()
    return F.when(goes_left, _chance(node.leftChild(), features)).otherwise(_chance(node.rightChild(), features))


def train_on_texts(docs: DataFrame, per_label: int = TRAINING_FINDINGS) -> Callable[[Column], Column]:
    """A forest from the findings in all documents, labelled by documented forms; ``per_label`` as in ``train``."""
    return train(label_findings(findings(docs)), per_label)


def scan(docs: DataFrame, chance: Callable[[Column], Column] | None, threshold: float = 0.5) -> DataFrame:
    """``doc_id, n_candidates, secrets, redacted`` for every document, and its input as the struct ``row``.

    ``secrets``: start (from 0, in characters), length and chance of each
    candidate judged a secret. ``redacted``: the text with each secret replaced by
    ``[secret]``. Null texts stay null and hold nothing. ``chance``: what ``train``
    gave; None takes every candidate for a secret.
    """
    values, parts = _parts(F.col("text"))
    judge = chance or (lambda features: F.lit(1.0))

    def verdict(value: Column, i: Column) -> Column:
        before, after = F.get("parts", i), F.get("parts", i + 1)
        features = F.array(*finding_features(value, F.right(before, F.lit(CONTEXT)), F.left(after, F.lit(CONTEXT))))
        return F.transform(F.array(features), judge)[0]

    length = lambda column, n: F.aggregate(F.slice(column, 1, n), F.lit(0), lambda total, x: total + F.length(x))
    found = docs.select("doc_id", "text", F.struct("*").alias("row"), F.when(F.rlike("text", F.lit(CANDIDATE)), values).alias("values"))
    found = found.select("*", F.when(F.col("values").isNotNull(), parts).alias("parts"))
    judged = found.withColumn("chances", F.transform("values", verdict))
    secrets = F.transform("values", lambda v, i: F.struct(
        (length("parts", i + 1) + length("values", i)).alias("start"), F.length(v).alias("length"), F.get("chances", i).alias("chance")
    ))
    kept = F.transform("values", lambda v, i: F.when(F.get("chances", i) >= threshold, F.lit("[secret]")).otherwise(v))
    text = F.array_join(F.zip_with("parts", kept, lambda part, value: F.concat(part, F.coalesce(value, F.lit("")))), "")
    return judged.select(
        "doc_id",
        F.coalesce(F.size("values"), F.lit(0)).alias("n_candidates"),
        F.coalesce(F.filter(secrets, lambda s: s["chance"] >= threshold), F.array()).alias("secrets"),
        F.when(F.exists("chances", lambda c: c >= threshold), text).otherwise(F.col("text")).alias("redacted"),
        "row",
    )


def scan_document_table(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_candidates, n_secrets, secrets`` of every row of the ``documents`` table."""
    docs = Tables(spark, folder)["documents"]
    return scan(docs, train_on_texts(docs)).select("doc_id", "n_candidates", F.size("secrets").alias("n_secrets"), "secrets")
