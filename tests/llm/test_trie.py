"""The prefix trie against one built turn by turn in Python, on made-up conversations."""

import hashlib
import random

import pytest

from fieldpulse.llm import prefix_trie, skew


def expected(paths: dict[int, list[tuple[str, str]]]):
    members = {}
    for conv, turns in paths.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        childless = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in members)]
        ends = ",".join(map(str, sorted(c for c in convs if len(paths[c]) == len(node))))
        out.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below), len(childless),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def trie(spark, rows):
    # Rows in random order, with a column whose name the operator uses itself.
    rows = random.Random(1).sample([(*r, "clash") for r in rows], len(rows))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tokens string")
    return sorted(map(tuple, prefix_trie.prefix_trie(prefix_trie.sequences(turns)).collect()), key=str)


@pytest.mark.parametrize("longest", [1, 2, 11])
def test_trie_equals_brute_force(spark, monkeypatch, longest):
    monkeypatch.setattr(skew, "HOT_SHARE", 10)
    monkeypatch.setattr(prefix_trie, "RANGE_BITS", 2)  # several ranges of ids in one node
    rng = random.Random(longest)
    paths = {c: [(rng.choice("ua"), rng.choice(["hé", "hallo", ""])) for _ in range(rng.randrange(1, longest + 1))] for c in range(60)}
    paths |= {c: paths[7] for c in range(100, 130)}
    rows = [(c, i, *turn) for c, turns in paths.items() for i, turn in enumerate(turns)]
    assert trie(spark, rows) == expected(paths)


def test_odd_turns(spark):
    # A missing number comes first, missing words count as empty, rows without a conversation are left out.
    rows = [(1, 0, "user", "a"), (1, None, None, None), (2, 5, "", ""), (None, 0, "user", "x")]
    assert trie(spark, rows) == expected({1: [("", ""), ("user", "a")], 2: [("", "")]})
    same = [(1, 0, "user", "a"), (1, 0, "user", "b"), (2, 0, "user", "b"), (2, 0, "user", "a")]
    assert [r[3] for r in trie(spark, same)] == [2, 2, 2]


def test_conversations_without_turns(spark):
    empty = spark.createDataFrame([(3, []), (4, None)], "conv_id long, tokens array<binary>")
    ends = hashlib.sha256(b"3,4").hexdigest()
    assert [tuple(r) for r in prefix_trie.prefix_trie(empty).collect()] == [(3, 0, None, 2, 0, 1, 0, ends)]
    assert prefix_trie.prefix_trie(empty.limit(0)).count() == 0
