"""License scans: text blocks that hold the words of a license notice.

An exact set-similarity join between the blocks of all texts and a list of
notices. The words of the notices are ordered by how rarely the collection uses
them. A block that holds the needed share of a notice's words must share one of
the notice's rarest words with it (prefix filter), have enough words of notices
at all (length filter), and still have enough of them left after the first one
that they share (positional filter). Only such pairs are compared.

Blocks overlap by half, so every passage of up to ``BLOCK`` words lies whole in one.
"""

from __future__ import annotations

import re
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.sources.tables import Tables

# ASCII letters and digits and everything beyond ASCII make words; texts are in lower case before.
# (Java matches a negated class of several ranges six times slower.)
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
BLOCK = 64
CONTAINED = 0.9  # share of a notice's distinct words that a block must hold: all of them below ten

# Phrases that must stand word by word, with the license family they name.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Sentences that tell which license applies, from the public texts of the licenses.
NOTICES = {
    "licensed under the apache license version 2.0": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "licensed under cc by-nc 4.0": "cc-by-nc-4.0",
    "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work": "cc0-1.0",
    "licensed under a creative commons attribution international license": "creative-commons",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "permission to use copy modify and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "released under the mit license": "mit",
    "this source code form is subject to the terms of the mozilla public license v. 2.0": "mpl-2.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
}


def words(text: Column) -> Column:
    """Words of a text in lower case; none for a null text."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _split(text: str) -> list[str]:
    return re.findall("[0-9a-z]+", text)


def word_ranks(docs: DataFrame, terms: set[str]) -> list[str]:
    """``terms`` from the rarest to the commonest by the documents that hold them (ties: in code-point order)."""
    known = F.array_intersect(words(F.col("text")), F.array(*map(F.lit, sorted(terms))))
    counts = dict(docs.select(F.explode(known).alias("term")).groupBy("term").count().collect())  # one row per term at most
    return sorted(terms, key=lambda t: (counts.get(t, 0), t))


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, contained: float = CONTAINED) -> DataFrame:
    """``row, n_words, found`` for every row of ``docs``.

    ``row`` holds the input's columns but ``text``. ``found`` lists ``label, phrase, start, n_words,
    containment``: each place of a phrase (``phrase`` true, containment 1), and each block that
    holds at least the share ``contained`` of a notice's distinct words. Places count words from 0.
    Null and empty texts have no words and nothing is found in them; repeated rows each keep their own result.
    """
    templates = [(_split(t), label, True) for t, label in phrases.items()] + [(_split(t), label, False) for t, label in notices.items()]
    if max((len(t) for t, _, _ in templates), default=0) > BLOCK // 2:
        raise ValueError(f"phrases and notices have at most {BLOCK // 2} words")
    ranked = word_ranks(docs, {w for t, _, _ in templates for w in t})
    index = _prefix_index(ranked, templates, contained)
    order, rarest = (F.array(*map(F.lit, terms)) for terms in (ranked, sorted({r[0] for r in index})))

    row = F.struct(*[docs[c] for c in docs.columns if c != "text"])
    texts = docs.select(row.alias("row"), F.monotonically_increasing_id().alias("id"), words(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(BLOCK // 2))
    likely = F.filter(starts, lambda s: F.arrays_overlap(F.slice("words", s + 1, BLOCK), rarest))
    blocks = F.when(F.arrays_overlap("words", rarest), F.transform(likely, lambda s: F.struct(s.alias("start"), F.slice("words", s + 1, BLOCK).alias("words"))))
    rows = texts.select("row", "id", F.size("words").cast("long").alias("n_words"), F.explode_outer(blocks).alias("block"))
    # An intersection keeps the order of its first side: a block's terms come from the rarest on.
    rows = rows.withColumn("terms", F.array_intersect(order, "block.words"))
    rows = rows.select("*", F.explode_outer(F.array_intersect("terms", rarest)).alias("term"))

    notice = docs.sparkSession.createDataFrame(index, INDEX_ROW)
    left = F.least(F.size("notice_terms") - F.col("notice_place"), F.size("terms") - F.array_position("terms", F.col("term")) + 1)
    met = (F.col("term") == F.col("first_term")) & (F.size("terms") >= F.col("needed")) & (left >= F.col("needed"))
    pairs = rows.join(F.broadcast(notice), met, "left").withColumn("common", F.array_intersect("terms", "notice_terms"))
    # A pair that meets on several terms counts on the first.
    alike = (F.get("common", F.lit(0)) == F.col("term")) & (F.size("common") >= F.col("needed"))
    places = F.when(F.col("phrase"), _phrase_places()).otherwise(F.array(F.col("block.start")))
    found = F.transform(
        places,
        lambda p: F.struct(
            F.col("label").alias("label"),
            F.col("phrase").alias("phrase"),
            p.cast("long").alias("start"),
            F.when(F.col("phrase"), F.size("notice_words")).otherwise(F.size("block.words")).cast("long").alias("n_words"),
            (F.size("common") / F.size("notice_terms")).alias("containment"),
        ),
    )
    return (
        pairs.select("id", "row", "n_words", F.when(alike, found).alias("found"))
        .groupBy("id")
        .agg(F.first("row").alias("row"), F.first("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("found"))).alias("found"))
        .drop("id")
    )


INDEX_ROW = "first_term string, notice_place int, label string, phrase boolean, needed int, notice_terms array<string>, notice_words array<string>"


def _prefix_index(ranked: list[str], templates: list[tuple[list[str], str, bool]], contained: float) -> list[tuple]:
    """One row per template and each of the rarest terms of which a matching block must hold one."""
    rank = {t: i for i, t in enumerate(ranked)}
    rows = []
    for text, label, phrase in templates:
        terms = sorted(set(text), key=rank.__getitem__)
        needed = len(terms) if phrase else ceil(contained * len(terms) - 1e-9)
        rows += [(t, i, label, phrase, needed, terms, text) for i, t in enumerate(terms[: len(terms) - needed + 1])]
    return rows


def _phrase_places() -> Column:
    """Where the phrase stands in the block, if it starts in the block's first half: the next block has the others."""
    block, phrase = F.col("block.words"), F.col("notice_words")
    starts = F.sequence(F.lit(0), F.least(F.size(block), F.lit(BLOCK // 2)) - 1)
    return F.transform(
        F.filter(starts, lambda i: F.slice(block, i + 1, F.size(phrase)) == phrase),
        lambda i: F.col("block.start") + i,
    )


def scan_document_table(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in each text of ``documents``: places of the base phrases and all labels found."""
    base = F.filter("found", lambda f: f["phrase"])
    places = F.transform(base, lambda f: f["start"])

    def joined(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")

    return scan(Tables(spark, folder)["documents"]).select(
        "row.doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda f: f["containment"])), F.lit(0.0)).alias("score"),
    )
