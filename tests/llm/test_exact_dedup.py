import hashlib
import re

import pytest

from retailstar.llm.exact_dedup import copy_groups, drop_copies

SCHEMA = "doc_id long, text string, lang string, digest string"


def expected(rows):
    """The groups by brute force: equal once ASCII blanks are gone."""
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((doc_id, text or ""))
    out = []
    for content, members in groups.items():
        keep = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))[0]
        sha = hashlib.sha256(content.encode()).hexdigest()
        out += [(i, keep, len(members), i == keep, sha) for i, _ in members]
    return sorted(out, key=str)


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "x") for i, t in rows], SCHEMA)


def test_groups_match_brute_force(spark):
    rows = [
        (1, "a b"), (2, "a  b"), (3, "ab"), (4, None), (5, ""), (6, " \t\n\x0b\x0c\r"), (7, "a b"),
        (8, "é ü"), (9, "éü"), (10, "A b"), (11, "long " * 20000), (12, "long" * 20000), (None, "a b"), (10, "A b"),
    ]
    got = sorted(map(tuple, copy_groups(frame(spark, rows)).collect()), key=str)
    assert got == expected(rows)


def test_a_content_on_most_rows_is_one_group(spark):
    rows = [(i, "same text") for i in range(4000)] + [(i, f"text {i}") for i in range(4000, 4100)]
    got = sorted(map(tuple, copy_groups(frame(spark, rows), salts=8).collect()), key=str)
    assert got == expected(rows)


def test_dropping_copies_keeps_columns_and_one_row_per_group(spark):
    rows = [(1, "a b"), (2, "a   b"), (3, "c"), (3, "c"), (None, "d"), (None, "e"), (4, None)]
    docs = frame(spark, rows)
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.text or "" for r in left.collect())) == ["", "a   b", "c", "d", "e"]


@pytest.mark.parametrize("function", [copy_groups, drop_copies])
def test_empty_table(spark, function):
    assert function(frame(spark, [])).count() == 0
