import random
import re

from retailstar.llm.line_dedup import drop_repeated_lines, repeated_lines

SCHEMA = "doc_id long, text string, dropped string"


def one_edit(a, b):
    """Whether at most one word was added, left out or replaced."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = 0
    while same < min(len(a), len(b)) and a[same] == b[same]:
        same += 1
    return a[same + 1:] == b[same + 1:] or a[same:] == b[same + 1:] or a[same + 1:] == b[same:]


def slow(docs):
    """Each line against all earlier ones."""
    earlier, out = [], {}
    for doc_id, text in sorted((d for d in docs if d[1] is not None), key=lambda d: (d[0] is not None, d[0] or 0)):
        lines = [re.findall(r"[^\x20\x09-\x0D]+", x) for x in text.split("\n")]
        dropped = []
        for i, words in enumerate(lines):
            close = lambda old: words == old or min(len(words), len(old)) >= 8 and one_edit(words, old)
            if words and any(close(old) for old in earlier):
                dropped.append(i)
            if words:
                earlier.append(words)
        out[doc_id] = (len(lines), dropped)
    return out


def test_lines_match_comparing_all_pairs(spark):
    rng = random.Random(8)
    known, docs = [], []
    for i in range(120):
        lines = []
        for _ in range(rng.randrange(1, 8)):
            words = list(rng.choice(known)) if known and rng.random() < 0.6 else [rng.choice("abcdefghij") for _ in range(rng.choice([0, 1, 3, 7, 8, 9, 14]))]
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                at = rng.randrange(len(words) + 1)
                words[at:at + rng.choice([0, 1])] = [rng.choice("klm")] * rng.choice([0, 1])
            known.append(words)
            lines.append(rng.choice([" ", "  ", "\t"]).join(words))
        docs.append((i, "\n".join(lines)))
    docs += [(None, "no id on this line of eight words"), (500, None), (501, ""), (502, "\n\n"), (503, "x " * 30_000 + "\n" + "x " * 30_001)]
    frame = spark.createDataFrame([(*d, "x") for d in docs], SCHEMA)
    expected = slow(docs)
    assert {r.doc_id: (r.lines, r.dropped) for r in repeated_lines(frame).collect()} == expected
    assert sum(len(d) for _, d in expected.values()) > 100
    cleaned = drop_repeated_lines(frame)
    assert cleaned.columns == frame.columns
    texts = dict(docs)
    for r in cleaned.collect():
        dropped = set(expected.get(r.doc_id, (0, []))[1])
        left = texts[r.doc_id] and "\n".join(x for i, x in enumerate(texts[r.doc_id].split("\n")) if i not in dropped)
        assert r.text == left


def test_repeated_rows_and_empty_table(spark):
    line = "one two three four five six seven eight"
    frame = spark.createDataFrame([(1, line, "x"), (1, line, "x"), (2, f"{line} nine\n{line}", "x")], SCHEMA)
    assert {r.doc_id: r.dropped for r in repeated_lines(frame).collect()} == {1: [], 2: [0, 1]}
    assert repeated_lines(frame.limit(0)).count() == drop_repeated_lines(frame.limit(0)).count() == 0


def test_documents_without_an_id_or_with_the_same_one_keep_their_own_lines(spark):
    a, b, c = ("one two three four five six seven eight", "another line that nobody else has written yet", "short")
    docs = [(1, a), (2, f"{a} x\n{c}"), (2, f"{b}\n{c} too"), (None, "nine lives"), (None, "ten green bottles"), (None, "nine lives")]
    frame = spark.createDataFrame([(*d, "x") for d in docs], SCHEMA)
    got = sorted(r.text for r in drop_repeated_lines(frame).collect())
    assert got == sorted([a, c, f"{b}\n{c} too", "nine lives", "ten green bottles", "nine lives"])
    strict = sorted(r.text for r in drop_repeated_lines(frame, least_words=100).collect())
    assert strict == sorted(text for _, text in docs)


def test_shorter_lines_may_differ_too_if_asked(spark):
    frame = spark.createDataFrame([(1, "a b c\na x c\na c\nz", "x"), (2, "q b c d", "x")], SCHEMA)
    assert {r.doc_id: r.dropped for r in repeated_lines(frame, least_words=2).collect()} == {1: [1, 2], 2: []}
