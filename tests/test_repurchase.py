"""Repurchase probabilities against what customers did in the days held out."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from retailstar.operators.repurchase import _histories, purchase_days, repurchase_probabilities
from retailstar.plans.layers import counted_write
from retailstar.sources.tables import open_tables


def _auc(rows, score):
    """Share of (buyer, other) pairs in which the buyer scores higher; ties count half."""
    buyers, others = ([r[score] for r in rows if r["bought"] == b] for b in (True, False))
    return sum((b > o) + (b == o) / 2 for b in buyers for o in others) / (len(buyers) * len(others))


def test_ranks_buyers_as_well_as_their_number_of_sales_does(spark, sf001):
    days = purchase_days(open_tables(spark, sf001))
    as_of = days.agg(F.max("day")).first()[0] - dt.timedelta(days=90)
    got = repurchase_probabilities(days, as_of)
    truth = days.groupBy("customer_key").agg(
        F.sum(F.when(F.col("day") <= F.lit(as_of), F.col("sales"))).alias("earlier"),
        F.max(F.col("day") > F.lit(as_of)).alias("bought"),
    ).where("earlier > 0")
    rows = truth.join(got, "customer_key").collect()
    assert len(rows) == truth.count() == got.count()
    assert _auc(rows, "probability") >= _auc(rows, "earlier") - 0.03
    share = sum(r["bought"] for r in rows) / len(rows)
    assert abs(sum(r["probability"] for r in rows) / len(rows) - share) < 0.1


def test_short_histories(spark):
    none = spark.createDataFrame([], "customer_key bigint, day date, sales bigint, spend double")
    assert repurchase_probabilities(none).count() == 0
    one = spark.createDataFrame([(1, dt.date(2026, 1, 1), 1, 5.0)], none.schema)
    with pytest.raises(ValueError):
        repurchase_probabilities(one)


def test_works_after_a_counted_write(spark, sf001):
    counted_write(spark.range(10), lambda df: df.write.format("noop").mode("overwrite").save())
    got = repurchase_probabilities(purchase_days(open_tables(spark, sf001)))
    assert 0 <= got.agg(F.min("probability")).first()[0] <= got.agg(F.max("probability")).first()[0] <= 1


def test_histories_equal_a_scan_of_each_customers_days(spark):
    last, horizon = dt.date(2026, 1, 1), 10
    sales = {1: [0, 3, 11, 12, 45], 2: [29], 3: [10, 20, 30], None: [5]}  # days before the last date
    rows = [(c, last - dt.timedelta(days=d), d % 3 + 1, float(d)) for c, days in sales.items() for d in days]
    got = _histories(spark.createDataFrame(rows, "customer_key bigint, day date, sales bigint, spend double"), last, horizon)
    expected = {}
    for c, days in sales.items():
        for back in range(max(days) // horizon + 1):
            past = [d for d in days if d >= back * horizon]
            recent = [d for d in past if d < (back + 1) * horizon]
            expected[c, back] = (
                min(past) - back * horizon, sum(d % 3 + 1 for d in past), sum(d % 3 + 1 for d in recent), sum(past),
                max(past) - back * horizon, back == 0 or any((back - 1) * horizon <= d < back * horizon for d in days),
            )
    features = ["recency", "frequency", "recent", "spend", "tenure"]
    found = {(r.customer_key, r.back): (*(round(math.expm1(r[f])) for f in features), r.back == 0 or r.bought == 1) for r in got.collect()}
    assert found == expected


def test_lines_are_shuffled_before_they_are_summed(spark, sf001):
    plan = purchase_days(open_tables(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan[plan.index("partial_sum("):]
