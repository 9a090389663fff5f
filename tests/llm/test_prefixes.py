"""The tree of shared beginnings against one built in memory, on conversations made up for the tests."""

import random
from collections import defaultdict

from ledgerline.llm.prefixes import shared_prefixes, subtree_sums

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain_tree(turns, others=()):
    talks = defaultdict(list)
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, (role or "").encode(), (text or "").encode()))
    for conv in others:
        talks[conv]
    members, ends = defaultdict(set), {}
    for conv, said in talks.items():
        said = tuple(t[2:] for t in sorted(said))
        for depth in range(len(said) + 1):
            members[said[:depth]].add(conv)
        ends[conv] = said
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
    rows = {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node]) for node, m in members.items()}
    return rows, {conv: (min(members[said]), len(said)) for conv, said in ends.items()}


def made_up_conversations():
    rnd = random.Random(8)
    turns = [(7, t, "user", "go on", "own") for t in range(60)] + [(8, t, "user", "go on", "own") for t in range(45)]  # a long chain
    for conv in range(10, 160):
        for turn in range(rnd.randint(1, 6)):
            turns.append((conv, turn if rnd.random() < 0.9 else None, rnd.choice(["user", "bot", None]) if turn > 2 else "user",
                          rnd.choice(["a b", "a b ", None, "ü\nx y"]) if turn else rnd.choice(["hi", "hi", "hi", "ho"]), "own"))
    return turns + [turns[-1], (None, 1, "user", "no conversation", "own"), (-5, None, None, None, None)]


def test_tree_equals_one_built_in_memory(spark):
    turns = made_up_conversations()
    others = spark.createDataFrame([(500,), (10,), (None,)], "conv_id long")
    nodes, ends = shared_prefixes(spark.createDataFrame(turns, SCHEMA), others)
    want, want_ends = plain_tree(turns, [500, 10])
    got = nodes.collect()
    assert len(got) == len(want) and {tuple(r)[1:] for r in got} == want
    names = {r["node"]: (r["conv_id"], r["depth"]) for r in got}
    assert {r["conv_id"]: names[r["node"]] for r in ends.collect()} == want_ends


def test_no_conversations(spark):
    nodes, ends = shared_prefixes(spark.createDataFrame([], SCHEMA))
    assert nodes.collect() == [] and ends.collect() == []


def test_sums_over_a_forest(spark):
    rnd = random.Random(3)
    parents = {i: None if i < 2 else i - 1 if i < 40 else rnd.randrange(i) for i in range(200)}
    rows = [(i, p, i % 3, i) for i, p in parents.items()]
    want = {i: [i % 3, i] for i in parents}
    for i in sorted(parents, reverse=True):
        if parents[i] is not None:
            want[parents[i]] = [a + b for a, b in zip(want[parents[i]], want[i])]
    tree = spark.createDataFrame(rows, "id long, up long, leaves long, saved long").selectExpr(
        "struct(0 as depth, id as a, -id as b) as node", "if(up is null, null, struct(0 as depth, up as a, -up as b)) as parent", "leaves", "saved")
    got = subtree_sums(tree).collect()
    assert len(got) == len(want) and {r["node"]["a"]: [r["leaves"], r["saved"]] for r in got} == want
