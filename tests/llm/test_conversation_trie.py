"""The trie of conversations against brute force. All turns are made up for the tests."""

import random
from collections import Counter, defaultdict

import pytest

from vitalstats.llm.conversation_trie import (
    WIDTH, Node, beginnings, block_nodes, ends_digests, insert, prefix_trie, seam_nodes, trie_report)

SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def brute_force(conversations):
    """{beginning: sums} of conversations {id: tuple of (role, text)}."""
    members, below = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                below[turns[:d - 1]].add(turns[:d])
    out = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        out[node] = (len(members[node]), len(below[node]), sum(out[b][2] for b in below[node]) or 1,
                     own + sum(out[b][3] for b in below[node]))
    return {(min(members[n]), len(n)): (min(members[n[:-1]]) if n else None, *out[n]) for n in members}


@pytest.mark.parametrize("block_size", [1, 2, 7, 500])
def test_blocks_and_seams_add_up(block_size):
    r = random.Random(block_size)
    ids = {(n, "x" * n): bytes(r.randrange(256) for _ in range(WIDTH - 4)) + n.to_bytes(4) for n in range(3)}
    conversations = {c: tuple(r.choice(list(ids)) for _ in range(r.randrange(7))) for c in range(200)}
    keyed = sorted((b"".join(ids[t] for t in turns), c) for c, turns in conversations.items())
    blocks = [keyed[k:k + block_size] for k in range(0, len(keyed), block_size)]
    rows = [row for n, b in enumerate(blocks) for row in block_nodes(n, *map(list, zip(*b)))]
    rows += [row for a, b in zip(blocks, blocks[1:]) for row in seam_nodes(a[-1][0], b[0][0])]
    shared, found = defaultdict(Counter), {}
    smallest = {}
    for row in rows:
        if row["node"] is None:
            found[row["conv_id"], row["depth"]] = tuple(row[s] for s in SUMS)
        else:
            shared[row["node"], row["depth"]].update({s: row[s] for s in SUMS})
            smallest[row["node"]] = min(row.get("conv_id", 1 << 60), smallest.get(row["node"], 1 << 60))
    found |= {(smallest[node], depth): tuple(sums[s] for s in SUMS) for (node, depth), sums in shared.items()}
    assert found == {k: v[1:] for k, v in brute_force(conversations).items()}


def test_tree_nodes_grow_through_every_layout():
    root = Node(b"", [])
    keys = [bytes([a, b]) + b"tail" for a in range(0, 256, 3) for b in (1, 2)]
    for n, key in enumerate(keys):
        insert(root, key, n)
        for byte in {k[0] for k in keys[:n + 1]}:
            assert root.child(byte) is not None
    assert root.bytes is None and root.child(1) is None
    assert len(set(beginnings(b"a" * 5 * WIDTH))) == 6


def test_odd_rows_and_copies_over_many_partitions(spark):
    long = [(7, t, "user", f"turn {t}") for t in range(1500)]  # deeper than Python's stack
    copies = [(c, t, "user", "same é") for c in range(100, 160) for t in (1, 2)]
    rows = long + copies + [(1, None, None, None), (1, 2, "user", "b"), (2, 1, "", ""), (2, 1, "", ""), (None, 1, "user", "lost"),
                            (3, 5, "us", "er"), (4, 5, "use", "r")]
    turns = spark.createDataFrame([(*r, "clash", "clash") for r in rows],
                                  "conv_id long, turn int, role string, text string, node string, key string")
    ids = spark.createDataFrame([(9,), (7,), (None,)], "conv_id long")
    want = defaultdict(tuple, {9: ()})
    for c, t, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] or 0)):
        want[c] += ((role or "", text or ""),)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        trie = prefix_trie(turns, ids)
        got = {(r["conv_id"], r["depth"]): (r["parent_conv_id"], *(r[s] for s in SUMS)) for r in trie.nodes.collect()}
        ends = sorted(m for r in trie.ends.collect() for m in r["members"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == brute_force(want)
    assert ends == sorted(want)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert trie_report(prefix_trie(turns)).collect() == []


def test_parts_of_one_node_are_hashed_as_one_list(spark):
    parts = [(1, 2, 1, [3, 4]), (1, 2, 0, [1, 2]), (5, 0, 0, [5])]
    ends = spark.createDataFrame(parts, "conv_id long, depth long, part long, members array<long>")
    one = spark.createDataFrame([(1, 2, 0, [1, 2, 3, 4]), (5, 0, 0, [5])], ends.schema)
    assert sorted(ends_digests(ends).collect()) == sorted(ends_digests(one).collect())
