import random

from civicspark.operators.components import connected_components


def _reachable(pairs):
    """Smallest node reached from each node, by repeated relabelling."""
    least = {n: n for p in pairs for n in p}
    changed = True
    while changed:
        changed = False
        for x, y in pairs:
            low = min(least[x], least[y])
            changed |= least[x] != low or least[y] != low
            least[x] = least[y] = low
    return least


def test_components_match_a_plain_relabelling(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(100, 140)]
    hub = [(500, i) for i in range(501, 560)]
    loose = [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    pairs = chain + hub + [(b, a) for a, b in loose] + chain[:3]
    got = connected_components(spark.createDataFrame(pairs, "a long, b long"))
    want = {n: c for n, c in _reachable(pairs).items() if any(n in p and p[0] != p[1] for p in pairs)}
    assert {r.node: r.component for r in got.collect()} == want
    assert got.count() == len(want)


def test_links_without_two_ends_are_ignored(spark):
    links = spark.createDataFrame([(1, None), (None, 2), (3, 3)], "a long, b long")
    assert connected_components(links).collect() == []
