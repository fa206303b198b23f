"""Hard negatives against a brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm.hard_negatives import hard_negatives, strassen

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 35), (70, 33, 129), (0, 5, 4)])
def test_strassen_is_exact(shape):
    m, k, n = shape
    draw = np.random.default_rng(m).integers
    a, b = draw(-(10**6), 10**6, (m, k)), draw(-(10**6), 10**6, (k, n))
    assert np.array_equal(strassen(a, b), a @ b)


def brute_force(rows, every):
    known = {}
    for i, label, vector, _ in rows:
        if None in (i, label, vector) or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        known[i] = min(known.get(i, row), row)
    found = []
    for anchor, (label, vector) in known.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in known.items() if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            low, high = -50 * minus, -95 * minus
            fit = [(i, -s) for s, i, other in scored if other != label and low <= -100 * s <= high][:3]
            found += [(anchor, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(fit, 1)]
    return sorted(found)


def test_equals_brute_force(spark):
    draw = np.random.default_rng(5)
    rows = []
    for i in range(700):
        # A third of the rows are one label; many vectors are equal.
        label = 0 if i % 3 else int(draw.integers(1, 5))
        vector = [1.0, 0.5, 0.25] if i % 4 == 0 else draw.normal(0.2, 0.5, 3).tolist()
        rows.append((i, label, vector, "x"))
    rows += [(701, None, [1.0, 1.0, 1.0], "x"), (None, 1, [1.0, 1.0, 1.0], "x"), (702, 1, None, "x")]
    rows += [(703, 1, [1.0, None, 1.0], "x"), (704, 1, [math.nan, 1.0, 1.0], "x"), (705, 1, [math.inf, 1.0, 1.0], "x")]
    rows += [(706, 1, [], "x"), (707, 2, [3.0], "x"), (20, 3, [2.0, 2.0, 2.0], "x"), rows[40]]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 20 == 0)
    expected = brute_force(rows, 20)
    assert expected and sorted(map(tuple, got.collect())) == expected


def test_without_rows_or_anchors(spark):
    rows = spark.createDataFrame([(1, 1, [1.0], "x"), (3, 2, [1.0], "x")], SCHEMA)
    assert hard_negatives(rows, F.col("id") % 2 == 0).count() == 0
    assert hard_negatives(rows.limit(0), F.lit(True)).count() == 0


def test_too_large_components_raise(spark):
    rows = spark.createDataFrame([(1, 1, [5000.0], "x")], SCHEMA)
    with pytest.raises(Exception, match="not below 2048"):
        hard_negatives(rows, F.lit(True)).collect()
