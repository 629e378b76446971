"""The prefix trie against plain dictionaries, on chat turns made up for the test."""

from collections import defaultdict
from hashlib import sha256

import pytest

from areastats.llm import conversation_trie as trie

A, B, C = ("user", "hello there"), ("assistant", "hi"), ("user", "one two three")
CONVERSATIONS = {
    1: [A, B, C], 2: [A, B, C], 3: [A, B], 4: [A, C, B, A], 5: [B], 6: [], 7: [], 8: [A, B, C, A, B, C, A, B, C], 9: [A, B, C, A, B, B],
    10: [("", ""), A], 11: [("", "")], 12: [A, A, A], -3: [A, B, C, A], 14: [A, B, C, A, B, C, A],
}


def plain_trie(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        childless = [n for n in below if not any(m[:-1] == n for m in members if m)]
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        yield (
            min(convs),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(convs),
            sum(m[:-1] == node for m in members if m),
            len(childless),
            sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
            sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )


@pytest.mark.parametrize(("segment", "batch"), [(4_096, 200_000), (2, 5)])
def test_trie_equals_plain_dictionaries(spark, monkeypatch, segment, batch):
    """Also with conversations cut into short segments and tries of a few turns."""
    monkeypatch.setattr(trie, "SEGMENT", segment)
    monkeypatch.setattr(trie, "BATCH_TURNS", batch)
    rows = [(c, None if i == 0 else i, r or None, t or None, 1) for c, turns in CONVERSATIONS.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in CONVERSATIONS], "conv_id long")
    got = [tuple(r) for r in trie.prefix_trie(trie.digest_turns(turns), ids).collect()]
    assert sorted(got, key=str) == sorted(plain_trie(CONVERSATIONS), key=str)


def test_no_conversations_give_no_rows(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.prefix_trie(trie.digest_turns(turns), turns).count() == 0


def test_two_fattest():
    for low in range(40):
        for high in range(low + 1, 40):
            assert trie.two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)
