import random

from custodian.operators.components import connected_components
from custodian.operators.identity import identity_merge_groups


def expected(pairs):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root)}


def test_random_graph_star_and_chain(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(2000), rng.randrange(2000)) for _ in range(900)]
    pairs += [(5000, 5001 + i) for i in range(300)]
    pairs += [(7000 + i, 7001 + i) for i in range(200)]
    rows = connected_components(spark.createDataFrame(pairs, "u long, v long")).collect()
    assert len(rows) == len({r.id for r in rows})
    want = expected(p for p in pairs if p[0] != p[1])
    assert {r.id: r.component for r in rows} == want


def test_empty_null_and_self_links(spark):
    links = spark.createDataFrame([(1, 1), (None, 2), (3, None)], "u long, v long")
    assert connected_components(links).collect() == []


def test_accounts_in_a_chain_of_300_form_one_group(spark):
    """Made-up accounts: neighbours share an address or a user name in turn."""
    rows = []
    for i in range(300):
        rows.append((f"D{i % 2}\\user{i // 2:04d}", f"mail{(i + 1) // 2:04d}@example.test"))
    df = spark.createDataFrame(rows, "unique_identifier string, email string")
    groups = identity_merge_groups(df).collect()
    assert len(groups) == 300
    assert {g.group_id for g in groups} == {min(r[0] for r in rows)}
    assert {g.group_size for g in groups} == {300}
