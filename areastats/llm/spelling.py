"""Spelling variants: words one edit apart, and the commonest form each one leads to.

Every word is a vector of letter-group counts, and the words form a trie with one
level per group. One edit moves at most one count up and one count down, so a
depth-first search from a word may spend one surplus and one deficit on its way
to the leaves, whose words are then compared letter by letter.

The first levels of the trie are keys of a Spark shuffle: each word goes to the
subtrees that its search reaches. The larger the vocabulary, the more levels are
keys, so that a subtree stays small enough for one task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.sources.sinks import stage

WORD = re.compile(rb"[a-z\xC0-\xFF]+")
WORDS_HELD = 200_000  # distinct words that a task counts before it hands them on

# Letter groups, one per trie level; all other letters are one more group.
GROUPS = [*"eantiorshldcu", "gmé", "pbñ", "fvwy", "kqjxzè"]
MOST = 7  # larger counts of a group are one branch
SUBTREE_WORDS = 50_000  # words of the largest subtree that one task holds
PAIRS_AT_ONCE = 1 << 18
LEAF_PAIRS = 2_048
COMPARED = 32  # letters of both ends that are compared for many pairs at once


def latin_words(text: str | None) -> list[bytes]:
    """Runs of Latin letters (A to Z, À to ÿ) in Latin-1, only A to Z in lower case; none for a null text."""
    return WORD.findall((text or "").encode("latin-1", "replace").lower())


def count_words(docs: DataFrame, alter: Callable[[int | None, list[bytes]], list[bytes]] = lambda doc_id, words: words) -> DataFrame:
    """``word, n``: partial counts of the words in ``text``; a word may have several rows.

    ``alter`` gets the ``doc_id`` and the words of a document and returns the words to count.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()

        def rows() -> pd.DataFrame:
            return pd.DataFrame({"word": [w.decode("latin-1") for w in counts], "n": list(counts.values())})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                counts.update(alter(doc_id, latin_words(text)))
                if len(counts) >= WORDS_HELD:
                    yield rows()
                    counts.clear()
        if counts:
            yield rows()

    return docs.select("doc_id", "text").mapInPandas(count, "word string, n long")


def vocabulary(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n``: distinct words of enough letters and occurrences, from partial counts."""
    return words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def near_words(vocab: DataFrame, subtree_words: int = SUBTREE_WORDS) -> DataFrame:
    """``a, n_a, b, n_b``: every pair of words of ``vocab`` (word, n) one edit apart, once."""
    counts = [F.least(F.char_length("word") - F.char_length(F.translate("word", g, "")), F.lit(MOST)) for g in GROUPS]
    words = stage(vocab.select("word", "n", F.array(*counts).cast("array<int>").alias("counts")), "spelling-words")
    levels = 3
    while levels < len(GROUPS):
        largest = words.groupBy(F.slice("counts", 1, levels)).count().agg(F.max("count")).first()[0]
        if (largest or 0) <= subtree_words:
            break
        levels += 1
    visits = words.select("word", "n", "counts", F.inline(_subtrees(F.slice("counts", 1, levels), levels)))

    def search(subtree: pd.DataFrame) -> pd.DataFrame:
        return _search_subtree(subtree, levels)

    # A search costs far more than its few bytes: keep the tasks that sizes alone would merge.
    tasks = int(vocab.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return visits.repartition(tasks, "subtree").groupBy("subtree").applyInPandas(search, "a string, n_a long, b string, n_b long")


def _subtrees(key: Column, levels: int) -> Column:
    """The subtrees that a search reaches: ``subtree, surplus, deficit`` with what is left of the budget.

    Of two words with equal lengths in different subtrees, only the one with the
    smaller key searches, so every surplus comes before its deficit.
    """
    count = [F.get(key, F.lit(i)) for i in range(levels)]

    def visit(up: int | None = None, down: int | None = None) -> Column:
        moved = [c + int(i == up) - int(i == down) for i, c in enumerate(count)]
        there = F.struct(
            F.array(*moved).alias("subtree"), F.lit(int(up is None)).alias("surplus"), F.lit(int(down is None)).alias("deficit")
        )
        # The top branch holds all larger counts, so a count there does not move up.
        exists = (F.lit(True) if up is None else count[up] < MOST) & (F.lit(True) if down is None else count[down] > 0)
        return F.when(exists, there)

    ups = [visit(i) for i in range(levels)]
    both = [visit(i, j) for i in range(levels) for j in range(i + 1, levels)]
    return F.array_compact(F.array(visit(), *ups, *both))


class Letters(NamedTuple):
    """Words with their first and last letters (the latter from the end), and four of each as one number."""

    words: list[bytes]
    lengths: np.ndarray
    heads: np.ndarray
    tails: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _search_subtree(subtree: pd.DataFrame, levels: int) -> pd.DataFrame:
    """Pairs between the words that live in a subtree and all words whose search reaches it."""
    counts = np.array(subtree["counts"].tolist(), np.int8)[:, levels:].reshape(len(subtree), -1)
    home = subtree["surplus"].to_numpy(bool)
    order = np.flatnonzero(home)
    if counts.shape[1]:
        order = order[np.lexsort(counts[order].T[::-1])]
    letters = _letters([w.encode("latin-1") for w in subtree["word"]])
    found = []
    for asked, held in _batches(_reachable(counts[order], counts, subtree["surplus"].to_numpy(np.int8), subtree["deficit"].to_numpy(np.int8))):
        held = order[held]
        near = _one_edit(letters, asked, held)
        asked, held = asked[near], held[near]
        # Two words of equal length in their own subtree find each other: keep one direction.
        once = ~home[asked] | (letters.lengths[asked] < letters.lengths[held]) | (asked < held)
        found.append((asked[once], held[once]))
    a, b = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, int) for i in (0, 1))
    w, n = subtree["word"].to_numpy(), subtree["n"].to_numpy()
    return pd.DataFrame({"a": w[a], "n_a": n[a], "b": w[b], "n_b": n[b]})


def _reachable(tree: np.ndarray, asked: np.ndarray, surplus: np.ndarray, deficit: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Depth-first search of all asked vectors at once through a trie given as its sorted leaves."""
    todo = [(0, 0, len(tree), np.arange(len(asked)), surplus, deficit)]
    while todo:
        level, start, end, rows, up, down = todo.pop()
        if level == tree.shape[1] or (end - start) * len(rows) <= LEAF_PAIRS:
            for part in range(0, len(rows), max(1, PAIRS_AT_ONCE // max(1, end - start))):
                some = rows[part : part + max(1, PAIRS_AT_ONCE // max(1, end - start))]
                yield np.repeat(some, end - start), np.tile(np.arange(start, end), len(some))
            continue
        edges = start + np.flatnonzero(np.diff(tree[start:end, level])) + 1
        for first, last in zip([start, *edges], [*edges, end]):
            more = tree[first, level] - asked[rows, level]
            up_left, down_left = up - np.maximum(more, 0), down - np.maximum(-more, 0)
            alive = (up_left >= 0) & (down_left >= 0)
            if alive.any():
                todo.append((level + 1, first, last, rows[alive], up_left[alive], down_left[alive]))


def _batches(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same pairs in fewer, larger arrays."""
    held, size = [], 0
    for pair in pairs:
        held.append(pair)
        size += len(pair[0])
        if size >= PAIRS_AT_ONCE:
            yield tuple(np.concatenate(side) for side in zip(*held))
            held, size = [], 0
    if held:
        yield tuple(np.concatenate(side) for side in zip(*held))


def _letters(words: list[bytes]) -> Letters:
    def matrix(parts: list[bytes]) -> np.ndarray:
        return np.array(parts, f"S{COMPARED}").view(np.uint8).reshape(-1, COMPARED)

    lengths = np.fromiter(map(len, words), np.int64, len(words))
    heads, tails = matrix([w[:COMPARED] for w in words]), matrix([w[::-1][:COMPARED] for w in words])
    return Letters(words, lengths, heads, tails, *(np.ascontiguousarray(m[:, :4]).view("<u4")[:, 0] for m in (heads, tails)))


def _one_edit(w: Letters, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places of the pairs whose second word comes from the first by one inserted or replaced letter."""
    rows = np.flatnonzero((w.lengths[b] - w.lengths[a]).view(np.uint64) <= 1)
    a, b = a[rows], b[rows]
    # One edit leaves the first or the last half of the shorter word as it is.
    half = np.minimum(w.lengths[a] // 2, 4) * 8
    cut = np.uint32(0xFFFFFFFF) >> (32 - half).astype(np.uint32)
    kept = np.flatnonzero((((w.first[a] ^ w.first[b]) & cut) == 0) | (((w.last[a] ^ w.last[b]) & cut) == 0))
    rows, a, b = rows[kept], a[kept], b[kept]
    shared = np.zeros(len(rows), np.int64)
    for side in (w.heads, w.tails):
        differs = side[a] != side[b]
        shared += np.where(differs.any(1), differs.argmax(1), COMPARED)
    near = (shared >= w.lengths[b] - 1) & (a != b)
    for r in np.flatnonzero(w.lengths[b] > COMPARED):
        near[r] = _one_edit_apart(w.words[a[r]], w.words[b[r]])
    return rows[near]


def _one_edit_apart(a: bytes, b: bytes) -> bool:
    """The same for two words of any length, ``b`` not the shorter one."""
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[at + (len(a) == len(b)) :] == b[at + 1 :]


def variants(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for every distinct word of ``words`` (word, n; partial counts).

    ``form`` is the near word that occurs most (ties: the first in code-point
    order) if it occurs at least twice as often as the word, else null. ``root``
    follows the forms to the last one. Words are of Latin letters, as
    ``count_words`` gives them; null words are ignored and an empty table gives no rows.
    """
    vocab = stage(vocabulary(words, min_length, min_count), "spelling-vocabulary")
    pairs = near_words(vocab)
    both = pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")),
    )))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    often = -F.col("best.rank") >= 2 * F.col("n")
    rows = stage(
        vocab.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(often, F.col("best.near")).alias("form"),
            F.when(often, -F.col("best.rank")).alias("form_n"),
        ),
        "spelling-forms",
    )
    return rows.join(_roots(rows), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(rows: DataFrame) -> DataFrame:
    """``word, root`` of the words that have a form.

    Each round lets a word point to where its target points. A form occurs at
    least twice as often as its word, so chains are short and there are no circles.
    """
    links = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stage(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if not links.where("moved").limit(1).count():
            return links.select("word", "root")
        links = links.select("word", "root")
