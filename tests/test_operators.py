"""Distributed operators checked against plain Python on skewed, tied inputs."""

from __future__ import annotations

import random
from itertools import groupby

from pyspark.sql import functions as F

from credence.operators.keyed import keep_first, nulls_first
from credence.operators.ordering import running_sums, with_positions


def _skewed_rows(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if i % 3 == 0 else f"g{rng.randrange(50)}"
        rows.append((i, group, rng.randrange(40), rng.randrange(5)))
    return rows


def test_running_sum_matches_python_with_a_hot_group(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "k long, grp string, x long, v long").repartition(6)
    out = running_sums(df, {"run": F.col("v")}, [F.col("x"), F.col("k")], partition=["grp"],
                       inclusive=False).collect()
    got = {r.k: r.run for r in out}
    expected = {}
    keyed = sorted(rows, key=lambda r: (r[1], r[2], r[0]))
    for _, members in groupby(keyed, key=lambda r: r[1]):
        total = 0
        for k, _, _, v in members:
            expected[k] = total
            total += v
    assert got == expected


def test_positions_are_a_permutation_in_order_with_ties(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "k long, grp string, x long, v long").repartition(5)
    out = with_positions(df, [F.col("x").desc(), F.col("grp")]).collect()
    assert sorted(r.position for r in out) == list(range(1, len(rows) + 1))
    by_position = sorted(out, key=lambda r: r.position)
    keys = [(-r.x, r.grp) for r in by_position]
    assert keys == sorted(keys)


def test_keep_first_picks_the_smallest_row_per_key(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "k long, grp string, x long, v long")
    out = {r.grp: (r.x, r.k) for r in keep_first(df, ["grp"], [F.col("x"), *nulls_first(F.col("k"))])
           .collect()}
    expected = {}
    for k, grp, x, _ in rows:
        if grp not in expected or (x, k) < expected[grp]:
            expected[grp] = (x, k)
    assert out == expected
