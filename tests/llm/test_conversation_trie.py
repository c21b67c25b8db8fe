"""The prefix trie against one that is built turn by turn."""

import hashlib
from collections import defaultdict

from orderflow.llm.conversation_trie import conversation_trie


def every_beginning(conversations):
    """The trie of ``{conv_id: [(role, text), ...]}``, one row a node, sorted."""
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        turns = tuple(conversations[c])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
        ends[turns].append(str(c))
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    rows = []
    for node in sorted(members, key=len, reverse=True):
        above, shared = node[:-1] if node else None, len(members[node])
        leaves[node] += not children[node]
        saved[node] += (shared - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            children[above], leaves[above], saved[above] = children[above] + 1, leaves[above] + leaves[node], saved[above] + saved[node]
        digest = hashlib.sha256(",".join(ends[node]).encode()).hexdigest()
        rows.append((members[node][0], len(node), members[above][0] if node else -1, shared, children[node], leaves[node], saved[node], digest))
    return sorted(rows)


def test_long_chains_branches_and_ends(spark):
    # Made-up turns: a trunk of 70 turns with branches of all lengths, copies of one conversation, and odd values.
    trunk = [("user" if i % 2 else "assistant", f"turn {i} é") for i in range(70)]
    told = {i: trunk[:i] + [("user", f"aside {i}")] * (i % 7) for i in range(0, 70, 3)}
    told |= {100 + i: [("user", "hello"), ("assistant", "hello")] for i in range(20)} | {200: [("", "")], 201: [("", "user")], 202: [("user", "")]}
    rows = [(c, None if i == 0 else i, role or None, text or None) for c, turns in told.items() for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame([*rows, (None, 1, "user", "no conversation")], "conv_id long, turn int, role string, text string")
    every = spark.createDataFrame([(c,) for c in told] + [(300,), (None,)], "conv_id long")
    found = conversation_trie(table.repartition(6), every).fillna(-1, ["parent_conv_id"])
    assert sorted(map(tuple, found.collect())) == every_beginning(told | {300: []})
    assert conversation_trie(table.limit(0)).count() == 0
