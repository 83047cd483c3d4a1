import os

import pytest
from pyspark.sql import functions as F

from retailstar.llm.frames import held_out
from retailstar.llm.language import identify_languages, learn_languages
from retailstar.llm.quality import ByteNet, keep_good, learn_quality, score_quality


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs, spark.read.parquet(f"{folder}/labels.parquet")


def test_languages_of_held_out_documents(corpus):
    docs, _ = corpus
    new = docs.where(held_out(F.col("doc_id")) & (F.length("text") > 0))
    found = identify_languages(new, learn_languages(docs.where(~held_out(F.col("doc_id")))))
    rows = found.join(new.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    sure = [r for r in rows if r.reliable]
    assert len(sure) > 0.9 * len(rows)
    assert sum(r.lang == r.lang_pred for r in sure) > 0.99 * len(sure)
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_have_no_language(spark):
    schema = "doc_id long, text string, lang string, found string, score string"
    known = [(1, "the cat and the dog", "en", "", ""), (2, "le chat et le chien", "fr", "", ""), (3, None, None, "", "")]
    docs = spark.createDataFrame(known + [(4, "", "fr", "", ""), (5, "12 _ !", "en", "", ""), (None, "the " * 90000, "en", "", "")], schema)
    languages = learn_languages(docs)
    rows = {r.doc_id: r for r in identify_languages(docs, languages).collect()}
    assert {i: rows[i].lang_pred for i in rows} == {1: "en", 2: "fr", 3: "und", 4: "und", 5: "und", None: "en"}
    assert rows[3].score == 0
    nothing = learn_languages(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}
    assert identify_languages(docs.limit(0), languages).count() == 0


def test_quality_of_held_out_documents(corpus):
    docs, labels = corpus
    new = held_out(F.col("doc_id"))
    net = learn_quality(docs, labels.where(~new))
    rows = score_quality(docs.where(new), net).join(labels.select("doc_id", "quality"), "doc_id").collect()
    good = [r for r in rows if r.quality == 1]
    bad = [r for r in rows if r.quality == 0]
    assert sum(r.predicted for r in good) > 0.98 * len(good)
    assert sum(r.predicted for r in bad) < 0.1 * len(bad)
    kept = keep_good(docs.withColumn("score", F.lit("x")), net)
    assert kept.columns == [*docs.columns, "score"]
    assert kept.count() == score_quality(docs, net).where("predicted = 1").count()


def test_quality_of_odd_texts(spark):
    net = ByteNet()
    texts = [None, b"", b"a", b"ab\xc3\xa9" * 100_000]
    assert all(0 <= net.score(t) <= 1 for t in texts)
    assert net.score(None) == net.score(b"")
    docs = spark.createDataFrame([(1, None), (None, "a"), (1, None)], "doc_id long, text string")
    assert score_quality(docs, net).count() == 3
    assert score_quality(docs.limit(0), net).count() == keep_good(docs.limit(0), net).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert 0 <= learn_quality(docs, labels).score(b"text") <= 1


def test_pieces_of_a_long_text_join_seamlessly(monkeypatch):
    from retailstar.llm import quality

    net, text = ByteNet(3), bytes(range(32, 127)) * 40
    whole = net.score(text)
    monkeypatch.setattr(quality, "PIECE", 2 * quality.HALF)
    assert net.score(text) == pytest.approx(whole)
