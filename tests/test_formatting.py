"""Two-decimal text of 32-bit float ratios, checked against exact decimals."""

import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

from cartwise.functions.formatting import format_percent, format_ratio


def _exact(value: np.float32) -> str:
    return str(Decimal(float(value)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_known_values(spark):
    df = spark.createDataFrame(
        [(1, 8), (7, 40), (201, 200), (21, 160), (None, 3), (1, 0)], "a bigint, b bigint"
    )
    got = df.select(format_ratio("a", "b"), format_percent("a", "b")).collect()
    assert [r[0] for r in got] == ["0.13", "0.17", "1.00", "0.13", None, None]
    assert got[3][1] == "13.12"
    assert got[0][1] == "12.50"


def test_matches_float32_exact_rounding(spark):
    rng = random.Random(11)
    pairs = [(rng.randint(0, 5000), rng.randint(1, 5000)) for _ in range(3000)]
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    got = df.select("a", "b", format_ratio("a", "b").alias("r"), format_percent("a", "b").alias("p")).collect()
    for a, b, r, p in got:
        q = np.float32(a / b)
        assert r == _exact(q)
        assert p == _exact(np.float32(q * np.float32(100)))
