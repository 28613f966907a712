"""The conversation trie against one built from plain tuples."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from moodflow.llm.prefix_trie import SubtreeQueue, build_trie, member_digests


def brute_trie(conversations):
    """{(smallest member, depth): totals} of conversations given as {id: ((role, text), ...)}."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    below = defaultdict(list)
    for node in members:
        for d in range(len(node) + 1):
            below[node[:d]].append(node)
    parents = defaultdict(set)
    for node in members:
        if node:
            parents[node[:-1]].add(node)
    found = {}
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if conversations[c] == node)
        found[min(ids), len(node)] = (
            min(members[node[:-1]]) if node else None, len(ids), len(parents[node]), sum(not parents[x] for x in below[node]),
            sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below[node] if x), sha256(ends.encode()).hexdigest(),
        )
    return found


def made_up(seed, n=300):
    """Conversations made up for the test, many of which begin alike or are the same."""
    rng = random.Random(seed)
    turns = [(rng.choice(["user", "assistant", ""]), rng.choice(["", "hello", "é" * 5, "a b", "x" * 50])) for _ in range(12)]
    found = {c * 7000 - 3500: tuple(rng.choice(turns[: 2 + d]) for d in range(rng.choice([0, 1, 2, 3, 5, 9]))) for c in range(n)}
    return found | {10**9 + c: (turns[0],) * 60 for c in range(n // 3)}


@pytest.mark.parametrize("hot_part", [2, 1000])
def test_trie_equals_one_of_tuples(spark, hot_part):
    conversations = made_up(hot_part)
    rows = [(c, None if i == 0 else i, r or None, t or None, 1, 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rows += [(None, 1, "user", "lost", 1, 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int, a int").repartition(4)
    trie = build_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"), hot_part)
    digests = {(r.node_conv_id, r.depth): r.ends_sha256 for r in member_digests(trie.ends).collect()}
    nodes = trie.nodes.collect()
    none = sha256(b"").hexdigest()
    got = {
        (r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, digests.get((r.conv_id, r.depth), none)) for r in nodes
    }
    assert len(got) == len(nodes) and got == brute_trie(conversations)


def test_queue_gives_all_messages_in_order_when_it_spills():
    rng = random.Random(5)
    queue, expected = SubtreeQueue(held=10), defaultdict(lambda: [0, 0])
    for _ in range(1000):
        place = (-rng.randrange(3), rng.randrange(-20, 20), 0)
        queue.push((*place, 1, place[1]))
        expected[place][0] += 1
        expected[place][1] += place[1]
    assert queue.spilled > 50 and len(queue.heap) <= 10
    for place in sorted([*expected, (-1, 50, 0)]):
        assert queue.take(place) == tuple(expected.get(place, (0, 0)))
    assert not queue.heap and not queue.runs


def test_no_rows(spark):
    trie = build_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert trie.nodes.collect() == [] and member_digests(trie.ends).collect() == []
