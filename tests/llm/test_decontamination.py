import math
import os
import random
import tracemalloc
from collections import Counter

import pytest

from retailstar.llm import decontamination
from retailstar.llm.decontamination import ItemIndex, drop_leaks, find_leaks, question_and_answer, words_of


def slow_scores(items, passage):
    """BM25 of every item for the passage's words, as a share of the item's own score."""
    texts = {i: words_of(t) for i, t in items}
    mean = sum(map(len, texts.values())) / len(texts)
    out = {}
    for i, words in texts.items():
        score = {}
        for w, n in Counter(words).items():
            df = sum(w in t for t in texts.values())
            idf = math.log(1 + (len(texts) - df + 0.5) / (df + 0.5))
            score[w] = idf * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(words) / mean))
        out[i] = sum(s for w, s in score.items() if w in passage) / sum(score.values())
    return out


def made_up(rng, n, vocabulary=400):
    return " ".join(f"w{int(rng.paretovariate(0.6)) % vocabulary}" for _ in range(n))


@pytest.mark.parametrize("passages, chars", [(decontamination.PASSAGES, decontamination.CHARS), (1, 1), (2, 50)])
def test_pruned_search_finds_all_that_full_scoring_finds(monkeypatch, passages, chars):
    monkeypatch.setattr(decontamination, "PASSAGES", passages)
    monkeypatch.setattr(decontamination, "CHARS", chars)
    rng = random.Random(2)
    items = [(i, f"{made_up(rng, rng.randrange(5, 40))}. {made_up(rng, 6)}") for i in range(60)]
    index = ItemIndex(items, threshold=0.5)
    hits = 0
    for _ in range(60):
        parts = [made_up(rng, rng.randrange(150))]
        for _, text in rng.sample(items, 2):
            words = text.split()
            parts += [" ".join(words[:rng.randrange(1, len(words) + 1)]), made_up(rng, 30)]
        doc = " ".join(parts)
        words, expected = words_of(doc), set()
        for start in range(0, len(words), index.longest):
            passage = set(words[start:start + 2 * index.longest])
            expected |= {i for i, s in slow_scores(items, passage).items() if s >= 0.5 + 1e-9}
        found = {index.ids[i] for i in index.search(doc)}
        assert expected <= found
        assert found <= expected | {i for i, s in slow_scores(items, set(words)).items() if s >= 0.5 - 1e-9}
        hits += len(expected)
    assert hits > 60


def test_a_very_long_text_needs_little_memory():
    rng = random.Random(4)
    item = lambda i: " ".join(f"w{(i * 31 + n * n) % 20_000}" for n in range(30)) + ". It is so."
    index = ItemIndex([(i, item(i)) for i in range(2000)])
    filler = " ".join(f"w{rng.randrange(20_000)}" for _ in range(20_000))
    text = " ".join([filler] * 20 + [item(7)])
    tracemalloc.start()
    found = index.search(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[index.ids.index(7)][1:] == (1.0, 1.0)
    assert peak < 100 << 20


def test_question_and_answer():
    assert question_and_answer("What is it? It is red.") == (["what", "is", "it"], ["it", "is", "red"])
    assert question_and_answer("only one part") == (["only", "one", "part"], [])
    assert question_and_answer(" ... ") == ([], [])


def test_leaks_need_question_and_answer(spark, monkeypatch):
    item = "Which river runs through the old town of Example? The river is called the Sample."
    other = "How many stones does the long bridge near the mill have? It has forty two stones."
    filler = "nothing of interest stands here " * 40
    docs = spark.createDataFrame([
        (1, f"{filler} {item} {filler}", "x"),
        (2, f"{filler} {item.upper().replace('?', ' --')}", "x"),
        (3, f"{filler} Which river runs through the old town of Example?", "x"),
        (4, filler, "x"), (5, None, "x"), (6, "", "x"), (None, item, "x"), (7, f"{other}\n{item}", "x"), (4, filler, "x"),
        (8, filler * 300 + item, "x"),
    ], "doc_id long, text string, leak string")
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, ""), (None, "!"), (1, item)], "item_id long, text string")
    expected = [(None, 1), (1, 1), (2, 1), (7, 1), (7, 2), (8, 1)]
    for size in (4096, 2):
        monkeypatch.setattr(decontamination, "INDEX_ITEMS", size)
        rows = [(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()]
        assert sorted(rows, key=lambda r: (r[0] or 0, r[1])) == expected
    left = drop_leaks(docs, items)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [3, 4, 4, 5, 6]
    assert find_leaks(docs, items.limit(0)).count() == find_leaks(docs.limit(0), items).count() == 0
    assert drop_leaks(docs, items.limit(0)).count() == 10


def test_every_verbatim_copy_in_the_corpus_is_found(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    texts = [(r.doc_id, r.text or "") for r in docs.collect()]
    verbatim = {(d, i.item_id) for i in items.collect() for d, t in texts if i.text in t}
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()}
    assert verbatim and verbatim <= found
    assert len(found) <= len(verbatim) + 3
