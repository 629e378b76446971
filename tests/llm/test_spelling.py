"""Spelling variants against a comparison of all pairs, on words made up for the test."""

import random
from collections import Counter

import pytest

from areastats.llm import spelling


def made_up_words():
    rng = random.Random(1)
    bases = ["".join(rng.choices("abeinorst", k=rng.randint(5, 9))) for _ in range(60)]
    # One letter beyond the top branch of its level, and words longer than the letters compared at once.
    bases += ["e" * n for n in range(5, 14)] + ["xy" * 20, "xy" * 20 + "a", "xy" * 20 + "b", "été" * 2]
    words = []
    for word in bases:
        words += [word] * rng.randint(1, 60)
        for _ in range(6):
            at, kind = rng.randrange(len(word) + 1), rng.random()
            word = word[:at] + (rng.choice("abeinorstéz") if kind < 0.6 else "") + word[at + (kind > 0.3) :]
            words += [word] * rng.randint(2, 20)
    return words


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    cuts = [b[:i] + b[i + 1 :] for i in range(len(b))]
    if len(a) < len(b):
        return a in cuts
    return a != b and any(c == a[:i] + a[i + 1 :] for i, c in enumerate(cuts))


@pytest.mark.parametrize("subtree_words", [50_000, 10])
def test_variants_equal_all_pairs(spark, monkeypatch, subtree_words):
    monkeypatch.setattr(spelling.near_words, "__defaults__", (subtree_words,))
    words = made_up_words()
    n = {w: c for w, c in Counter(words).items() if c >= 3 and len(w) >= 5}
    near = {w: [x for x in n if one_edit_apart(w, x)] for w in n}
    form = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    got = spelling.variants(spark.createDataFrame([(w, 1) for w in words] + [(None, 1)], "word string, n long")).collect()
    assert {tuple(r) for r in got} == {(w, n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n}
    assert len(got) == len(n)


def test_words_of_odd_texts(spark):
    texts = [None, "", "Été ÉTÉ été2été", "naïve—Naïve 日本 x", "naïve"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(4, "naïve", 1)], "doc_id long, text string, n int")
    counts = Counter()
    for r in spelling.count_words(docs).collect():
        counts[r.word] += r.n
    assert counts == {"Été": 1, "ÉtÉ": 1, "été": 2, "naïve": 4, "x": 1}
    assert spelling.variants(spelling.count_words(docs.limit(0))).count() == 0
