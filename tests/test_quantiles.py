"""Exact quantiles against sorted lists."""

import math
import random
from collections import defaultdict

import pytest

from dimcraft.operators.quantiles import exact_quantile


@pytest.mark.parametrize("share", [0.5, 0.95, 1.0])
def test_quantiles_equal_sorted_lists(spark, share):
    # Made-up values: a group with most rows, ties, negative and very large values, nulls, a null group and single rows.
    rng = random.Random(7)
    rows = [("hot", rng.randint(-50, 3_000_000)) for _ in range(4000)] + [("ties", v) for v in [5, 5, 5, 0, 0, -1, 9, None]]
    rows += [(None, v) for v in (3, 1, 2**62, 2**62 + 1, -2**62)] + [("one", 0), ("none", None)]
    values = defaultdict(list)
    for name, value in rows:
        if value is not None:
            values[name].append(value)
    want = {(name, len(v), sorted(v)[math.ceil(len(v) * share) - 1]) for name, v in values.items()}
    got = exact_quantile(spark.createDataFrame(rows, "name string, value long"), ["name"], "value", share).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_rows(spark):
    assert exact_quantile(spark.createDataFrame([], "name string, value long"), ["name"], "value", 0.5).count() == 0
