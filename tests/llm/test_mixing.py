import random

import pytest
from pyspark.sql import functions as F

from retailstar.llm.mixing import mix_sources, source_targets, take_mix

SCHEMA = "doc_id long, text string, source string, passes string, key string"


def slow_targets(sizes):
    """Share the total by weight; reshare what is over three times a source until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    target, capped, left = {}, set(), float(sum(sizes.values()))
    while True:
        rest = [s for s in names if s not in capped]
        total = sum(weight[s] for s in rest)
        target |= {s: left * weight[s] / total for s in rest}
        over = [s for s in rest if target[s] > 3 * sizes[s] + 1e-9]
        if not over:
            return target
        for s in over:
            target[s] = 3.0 * sizes[s]
            left -= target[s]
            capped.add(s)


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 5, "c": 7, "d": 900, None: 3},
    {"x": 10},
    {"a": 0, "b": 10, "é": 10, "z": 1000, "zz": 1, "A": 40},
])
def test_targets_reshare_what_is_over(spark, sizes):
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(frame).collect()}
    assert got == pytest.approx(slow_targets(sizes))


def corpus(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(["big"] * 6 + ["mid", "mid", "tiny"]), "x", "y") for i in range(3000)]
    rows += [(9001, None, "mid", None, None), (9002, "a b", None, None, None), (9003, "", "empty", None, None)]
    rows += [(9004, "long " * 50000, "big", None, None), (None, "no id", "mid", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_each_source_comes_near_its_target(spark):
    docs = corpus(spark)
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    by_source = {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        by_source.setdefault(r.source, []).append(r)
    for source, own in by_source.items():
        assert own[0].source_size == sum(r.size for r in own)
        largest = max(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= largest / 2 + 1
        assert len({r.passes for r in own if r.size}) <= 2
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))


def test_cleaner_documents_are_drawn_more_often(spark):
    rows = [(i, "word " * 10 if i % 2 else "w#%&! " * 10, "b" if i < 4000 else "a") for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = mix_sources(docs).where("source = 'a'").groupBy((F.col("doc_id") % 2).alias("clean")).sum("passes")
    counts = {r.clean: r["sum(passes)"] for r in drawn.collect()}
    assert counts[1] > 1.5 * counts[0]


def test_given_weights_decide_what_is_drawn(spark):
    rows = [(i, "word " * 10, "b" if i < 4000 else "a", [0.1, 0.9][i % 2] if i % 10 else None) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score double")
    drawn = mix_sources(docs, weight_col="score").where("source = 'a' AND doc_id % 10 <> 0").groupBy(F.col("doc_id") % 2).sum("passes")
    counts = dict(drawn.collect())
    assert counts[1] > 3 * counts[0]


def test_documents_without_an_id_are_drawn_apart(spark):
    rows = [(None if i % 2 else 5, f"text number {i}", "b" if i < 300 else "a") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = take_mix(docs)
    taken = {s: n for s, n in mixed.groupBy("source").agg(F.sum("passes")).collect()}
    assert abs(taken["a"] - 200) <= 1 and abs(taken["b"] - 400) <= 1
    assert sorted(map(str, mixed.collect())) == sorted(map(str, take_mix(docs.repartition(7)).collect()))


def test_taking_the_mix_keeps_columns(spark):
    docs = corpus(spark)
    mixed = take_mix(docs)
    assert mixed.columns == ["doc_id", "text", "source", "key", "passes"]
    assert mixed.where("passes < 1").count() == 0
    taken = mix_sources(docs).agg(F.sum("taken")).first()[0]
    words = F.size(F.filter(F.split("text", " "), lambda w: w != ""))
    assert mixed.agg(F.sum(words * F.col("passes"))).first()[0] == taken


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mix_sources(docs).count() == take_mix(docs).count() == 0
