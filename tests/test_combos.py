"""Pruned top-triple search equals brute-force enumeration."""

from collections import Counter
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from casework.operators.combos import top_triple


def brute(rows):
    baskets = {}
    for b, i in rows:
        baskets.setdefault(b, set()).add(i)
    c = Counter(t for items in baskets.values() for t in combinations(sorted(items), 3))
    if not c:
        return None
    best = max(c.values())
    return (min(t for t, n in c.items() if n == best), best)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 15), st.sampled_from("abcdefghij")), min_size=0, max_size=90))
def test_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows or [(0, None)], "b int, i string")
    got = [((r.i1, r.i2, r.i3), r.baskets) for r in top_triple(df, "b", "i", seed_items=3).collect()]
    want = brute(rows)
    assert got == ([] if want is None else [want])


def test_rare_items_in_a_huge_basket_are_pruned(spark):
    # One basket with many single-use items, plus a frequent triple in many baskets.
    rows = [(0, f"rare{i:03d}") for i in range(300)] + \
           [(b, x) for b in range(1, 40) for x in ("p", "q", "r")] + [(0, "p"), (0, "q"), (0, "r")]
    df = spark.createDataFrame(rows, "b int, i string")
    r = top_triple(df, "b", "i", seed_items=3).first()
    assert (r.i1, r.i2, r.i3, r.baskets) == ("p", "q", "r", 40)
