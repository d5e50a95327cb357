"""The closest members equal a plain comparison of all pairs, whichever groups count as large."""

import random

import pytest

from tidewater.operators.overlaps import closest_members


def all_pairs(rows, best):
    groups = {}
    for g, m in rows:
        if g is not None and m is not None:
            groups.setdefault(m, set()).add(g)
    out = []
    for m, own in groups.items():
        near = sorted((-len(own & other) / len(own | other), o, len(own & other)) for o, other in groups.items() if o != m and own & other)
        out += [(m, i + 1, o, n, -s) for i, (s, o, n) in enumerate(near[:best])]
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_all_pairs_at_every_limit(spark, seed):
    rng = random.Random(seed)
    # Group 0 holds a third of all rows; groups 1 and 2 are large, too.
    rows = [(0, rng.randrange(60)) for _ in range(70)] + [(rng.choice([1, 2]), rng.randrange(60)) for _ in range(40)]
    rows += [(rng.randrange(3, 40), rng.randrange(60)) for _ in range(100)] + [(None, 1), (3, None), (99, 1000)]
    df = spark.createDataFrame(rows, "g long, m long")
    for large in (4, 12, 1000):
        assert sorted(tuple(r) for r in closest_members(df, "g", "m", 3, large).collect()) == all_pairs(rows, 3)
