"""The dominance count against a direct count over all pairs of a small made-up table."""

import random

import pytest

from ledgerloom.operators.dominance import count_dominating


@pytest.mark.parametrize("block_rows", [1, 3, 7, 1000, None])
def test_matches_brute_force(spark, block_rows):
    rng = random.Random(block_rows)
    rows = [(f"k{i:03d}", rng.randint(0, 15), rng.randint(0, 15)) for i in range(120)]
    df = spark.createDataFrame(rows, "key string, x long, y long")
    got = {r["key"]: r["n"] for r in count_dominating(df, "x", "y", "key", block_rows=block_rows).collect()}
    want = {k: sum(1 for _, x2, y2 in rows if x2 <= x and y2 >= y) for k, x, y in rows}
    assert got == want
