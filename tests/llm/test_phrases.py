"""Collocations against a count of all phrases in plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from retailstar.llm import phrases
from retailstar.llm.phrases import Trie, _score, collocations

SMALL = {"bucket_bits": 12, "trie_phrases": 40}
UPPER = {c: c + 32 for c in range(65, 91)}


def expected(rows, max_words=3, least=10, covered=50, top=2000):
    times, words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(UPPER)):
            found = [w for w in re.split(r"[ \t]", piece) if w]
            words[lang] += len(found)
            for size in range(1, max_words + 1):
                times.update((lang, tuple(found[i:i + size])) for i in range(len(found) - size + 1))
    candidates = {key: a for key, a in times.items() if len(key[1]) > 1 and a >= least}
    out = {}
    for (lang, phrase), a in candidates.items():
        inside = lambda longer: len(longer) > len(phrase) and any(longer[i:i + len(phrase)] == phrase for i in range(len(longer)))
        if any(other == lang and 100 * b >= covered * a and inside(longer) for (other, longer), b in candidates.items()):
            continue
        cuts = []
        for k in range(1, len(phrase)):
            l, r = times[lang, phrase[:k]], times[lang, phrase[k:]]
            cuts.append((1000000 * a * a // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), l, r))
    return sorted(
        (lang, rank, phrase.decode(), -a, l, r, words[lang], -score)
        for lang, found in out.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)
    )


def _made_up(n):
    """Invented texts of few words, blanks of all kinds and characters of one to four bytes."""
    draw = random.Random(3)
    words = ["the", "The", "old", "café", "CAFÉ", "漢字", "🙂", "a", "b\x00", "é", "new york", "new york city"]
    gaps = [" "] * 6 + ["  ", "\t", ". ", ",", "\n", "\r\n", " !? ", "\x0b"]
    texts = ["".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randint(0, 40))) for _ in range(n)]
    return [(draw.choice(["en", "e", "fr", None, ""]), text) for text in texts] + [("en", None), ("fr", ""), (None, " . "), ("de", "x")]


@pytest.mark.parametrize("options", [{}, {"max_words": 2}, {"max_words": 4, "least": 4, "covered": 80, "top": 7}])
def test_equals_a_plain_count(spark, options):
    rows = _made_up(150)
    docs = spark.createDataFrame([(*row, 0) for row in rows], "lang string, text string, n int").repartition(3)
    got = collocations(docs, **options, **SMALL)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = expected(rows, **options)
    assert len(want) > 10
    assert sorted(map(tuple, got.collect())) == want


def test_rare_phrases_need_no_more_passes(spark, monkeypatch):
    draw, passes, counted = random.Random(5), [], phrases._counted
    monkeypatch.setattr(phrases, "_counted", lambda texts, some: passes.append(1) or counted(texts, some))
    # Made-up texts of 30 words have up to 27,900 phrases, of which nearly all are rare and all pass the few buckets.
    rows = [("en", " ".join(f"w{draw.randint(0, 29)}" for _ in range(50))) for _ in range(200)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = collocations(docs, bucket_bits=4, trie_phrases=40)
    assert sorted(map(tuple, got.collect())) == expected(rows)
    assert len(passes) == 1


def test_scores_are_exact_beyond_64_bits(spark):
    draw = random.Random(9)
    counts = [(a, a + draw.randint(0, 9), a * draw.randint(1, 3) + 1) for a in [10, 10**9 + 7, 10**14 + 1] for _ in range(20)]
    got = spark.createDataFrame(counts, "a long, l long, r long").select("a", "l", "r", _score()).collect()
    assert all(score == 1000000 * a * a // (l * r) for a, l, r, score in got)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string"), **SMALL).count() == 0
    assert collocations(spark.createDataFrame([("en", "just once")], "lang string, text string"), **SMALL).count() == 0


def test_trie_finds_its_strings_only():
    draw = random.Random(1)
    keys = sorted({bytes(draw.choice([0, 1, 97, 98, 255]) for _ in range(draw.randint(0, 6))) for _ in range(500)})
    trie = Trie(pa.array(keys, pa.large_binary()))
    for i, key in enumerate(keys):
        assert trie.key[trie.find(key)] == i
    for _ in range(500):
        other = bytes(draw.choice([0, 1, 97, 98, 255]) for _ in range(draw.randint(0, 7)))
        node = trie.find(other)
        assert (other in keys) == (node >= 0 and trie.key[node] >= 0)
    assert np.all(trie.check[:256] == -1)
