import hashlib
import random

from custodian.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, level string"


def expected(conversations):
    """Every prefix of every conversation, gathered in a dictionary."""
    members = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv_id)
    rows = []
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [b for b in below if not any(o[:len(b)] == b and len(o) > len(b) for o in below)]
        saved = sum((len(members[b]) - 1) * len(b[-1][1].encode()) for b in below if b)
        ends = ",".join(str(c) for c in sorted(convs) if conversations[c] == node)
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                     len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def test_tree_equals_one_built_in_memory(spark):
    rng = random.Random(5)
    turns = [("user", "a"), ("user", "é" * 9), ("bot", "a"), ("", "")]
    conversations = {i: tuple(rng.choices(turns, weights=[9, 3, 1, 1], k=rng.choice([1, 2, 3, 5, 9]))) for i in range(150)}
    conversations |= {200 + i: (turns[0],) * 7 for i in range(9)} | {300: (turns[2],) * 30, 301: (), 302: ()}
    rows = [(c, k or None, role or None, text or None, "x") for c, said in conversations.items() for k, (role, text) in enumerate(said)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 301, 5]], "conv_id long")
    df = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", "x")], SCHEMA)
    for size in (2, 3, 8):
        assert sorted(tuple(r) for r in prefix_tree(df, ids, size).collect()) == expected(conversations)


def test_small_tables(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []
    one = prefix_tree(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [tuple(r) for r in one] == expected({4: ()})
    # Turns of equal number are in the same order wherever they stand.
    rows = [(c, 1, "user", t, "x") for c, texts in ((1, "ab"), (2, "ba"), (3, "aab")) for t in texts]
    tree = prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.depth, r.n_convs) for r in tree if r.conv_id == 1) in ([(0, 3), (1, 3), (2, 2)], [(0, 3), (1, 3), (2, 3)])
