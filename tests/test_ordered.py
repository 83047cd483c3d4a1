"""Parallel running totals equal a plain sequential scan, ties and NULLs included."""

import random

from pyspark.sql import functions as F

from retailstar.operators.ordered import global_running


def test_running_sum_max_and_position(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([None, rnd.randint(-5, 20)]), rnd.random()) for i in range(500)]
    df = spark.createDataFrame(rows, "k bigint, v bigint, w double")
    out = global_running(
        df,
        [F.col("k").asc()],
        {"s": ("sum", F.col("v")), "m": ("max", F.col("w"))},
        position="pos",
        num_partitions=7,
    ).collect()
    got = {r.k: (r.pos, r.s, r.m) for r in out}
    s, m = None, None
    for pos, (k, v, w) in enumerate(sorted(rows), start=1):
        if v is not None:
            s = v if s is None else s + v
        m = w if m is None else max(m, w)
        assert got[k][0] == pos
        assert got[k][1] == s
        assert abs(got[k][2] - m) < 1e-12


def test_exclusive_max_before_each_row(spark):
    rows = [(3, 10), (1, 5), (2, 7), (4, None), (5, 1)]
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    out = global_running(df, [F.col("k")], {"prev": ("max", F.col("v"))}, inclusive=False, num_partitions=3)
    assert dict((r.k, r.prev) for r in out.collect()) == {1: None, 2: 5, 3: 7, 4: 10, 5: 10}


def test_descending_order_with_ties(spark):
    rows = [(1, 5.0), (2, 5.0), (3, 9.0), (4, 1.0)]
    df = spark.createDataFrame(rows, "k bigint, r double")
    out = global_running(df, [F.col("r").desc(), F.col("k").asc()], {"c": ("sum", F.col("r"))}, position="p")
    assert sorted((r.p, r.k, r.c) for r in out.collect()) == [(1, 3, 9.0), (2, 1, 14.0), (3, 2, 19.0), (4, 4, 20.0)]
