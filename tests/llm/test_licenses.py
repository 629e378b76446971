"""License scans against a plain search for phrases and notices, on texts made up for the test."""

import re

import pytest

from areastats.llm import licenses

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FILLER = "river stone amber the of under window license garden silver version 2 morning by "
TEXTS = [
    None,
    "",
    " .,; ",
    "mit",
    "MIT License",
    "Apache\nLicense, mit-license; GNU General Public   License! CC BY CC BY CC-BY",
    "gnu general license public license",
    FILLER * 30 + "Licensed under the Apache License, Version 2.0." + FILLER * 40 + "released under the MIT License",
    FILLER * 2_000 + "cc by",
    "É the MİT License été ünder cc by cc by",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and documentation files",
]


def plain_search(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = {
        (i, label)
        for phrase, label in licenses.PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    }
    return words, places


def notices_in(words):
    """Labels of notices with enough of their distinct words in some block."""
    found = set()
    for notice, label in licenses.NOTICES.items():
        terms = set(re.findall("[0-9a-z]+", notice))
        blocks = [set(words[i : i + licenses.BLOCK]) for i in range(0, max(len(words), 1), licenses.BLOCK // 2)]
        if any(len(terms & b) >= licenses.CONTAINED * len(terms) for b in blocks):
            found.add(label)
    return found


@pytest.fixture(scope="module")
def found(spark):
    rows = [(i, t, "row", 1) for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], "row", 1), (None, TEXTS[4], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, id int")
    return licenses.scan(docs).collect()


def test_places_and_notices_equal_a_plain_search(found):
    assert len(found) == len(TEXTS) + 2
    for r in found:
        words, places = plain_search(TEXTS[4 if r.row.doc_id is None else r.row.doc_id])
        assert r.n_words == len(words)
        assert {(f.start, f.label) for f in r.found if f.phrase} == places
        assert len([f for f in r.found if f.phrase]) == len(places)
        assert {f.label for f in r.found if not f.phrase} == notices_in(words)


def test_known_licenses_are_labelled(found):
    labels = {r.row.doc_id: {f.label for f in r.found} for r in found}
    assert labels[7] == {"apache", "apache-2.0", "mit"}
    assert labels[10] == {"mit"}
    assert labels[6] == labels[3] == labels[0] == set()


def test_an_empty_table_gives_no_rows(spark):
    assert licenses.scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0
