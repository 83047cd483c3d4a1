import random
import re
import tracemalloc

import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from retailstar.llm import simhash
from retailstar.operators.components import components


def slow_fingerprint(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, max_bits):
    """Smallest id reachable over pairs of close fingerprints, by comparing all of them."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= max_bits and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_fingerprints_match_the_definition():
    texts = [None, "", " \n", "one", "One TWO three", "a b c d e", "É é Ü b c d\te f", "x y " * 40000, "a a a a a a"]
    for text in texts:
        got = simhash.fingerprint(text.encode() if text is not None else None, 4) & (1 << 64) - 1
        assert got == slow_fingerprint(text, 4)


@pytest.mark.parametrize("slice_size", [1 << 22, 3000])
def test_near_links_connect_what_all_close_pairs_connect(spark, monkeypatch, slice_size):
    monkeypatch.setattr(simhash, "SLICE", slice_size)
    rng = random.Random(5)
    prints = {}
    for i in range(160):
        base = rng.choice(list(prints.values())) if prints and rng.random() < 0.8 else rng.getrandbits(64)
        for bit in rng.sample(range(64), rng.choice([0, 1, 3, 4, 5, 6])):
            base ^= 1 << bit
        prints[i] = base
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints.values()]
    groups = slow_groups(prints, 4)
    links_of = simhash._links_of_group(4, 4)
    links = []
    distinct = sorted(set(x[0] for x in signed))
    for key in range(16):
        near = [(p, 2 - (((p & (1 << 64) - 1) >> 60) ^ key).bit_count()) for p in distinct]
        group = pd.DataFrame([x for x in near if x[1] >= 0], columns=["fingerprint", "slack"])
        links += links_of(group).itertuples(index=False, name=None)
    root = {p: p for p in distinct}
    for _ in distinct:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    by_print = dict(zip((x[0] for x in signed), groups.values()))
    assert len({root[p] for p in distinct}) == len(set(groups.values()))
    assert len({(root[p], g) for p, g in by_print.items()}) == len(set(groups.values()))


def edited_copies(count, bits):
    """Distinct signed fingerprints that differ from one another in a few of their lowest ``bits`` bits."""
    rng, found = random.Random(9), set()
    while len(found) < count:
        found.add(sum(1 << b for b in rng.sample(range(bits), 3)))
    return sorted(found)


def test_pairs_of_a_large_group_are_not_kept(monkeypatch):
    monkeypatch.setattr(simhash, "SLICE", 1 << 14)
    group = pd.DataFrame({"fingerprint": edited_copies(1500, 24), "slack": 2})
    simhash._links_of_group(4, 4)(group.head(10))
    tracemalloc.start()
    links = simhash._links_of_group(4, 4)(group)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(links) == 1499
    assert peak < 20 << 20


def test_crowded_groups_are_split(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 20_000)
    prints = edited_copies(150, 40) + [-1, -2, 1 << 62]
    distinct = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    groups = list(simhash._groups(distinct, 4, 2))
    assert len(groups) > 1
    for rows, bits in groups:
        values = [len(simhash._masks(64 - bits, s)) for s in range(3)]
        sizes = {}
        for row in rows.collect():
            sizes[row.key] = sizes.get(row.key, 0) + values[row.slack]
        assert max(sizes.values(), default=0) <= 20_000
    root = {r.node: r.root for r in components(simhash.near_links(distinct, 4)).collect()}
    expected = slow_groups({p: p & (1 << 64) - 1 for p in prints}, 4)
    pairs = {(root.get(p, p), expected[p]) for p in prints}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_groups_of_documents(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(500)]
    texts = {}
    for i in range(60):
        text = [rng.choice(words) for _ in range(300)]
        texts[3 * i], texts[3 * i + 1] = " ".join(text), "  ".join(text).upper()
        text[rng.randrange(300)] = "changed"
        texts[3 * i + 2] = " ".join(text)
    texts |= {900: None, 901: "", 902: "tiny", 903: "x " * 100000}
    docs = spark.createDataFrame([(i, t, "a") for i, t in texts.items()], "doc_id long, text string, root string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_copy_groups(docs).collect()}
    prints = {i: slow_fingerprint(t, 4) for i, t in texts.items()}
    groups = slow_groups(prints, 4)
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in texts}
    left = simhash.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(groups.values()))


def test_only_near_copies_are_dropped_where_ids_are_null_or_repeated(spark):
    rng = random.Random(3)
    a, b, c, d, e = (" ".join(f"w{rng.randrange(500)}" for _ in range(300)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b.upper()), (None, c), (7, c), (8, d), (8, e), (8, e), (9, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [(r.doc_id, r.text.lower()) for r in simhash.drop_near_copies(docs).collect()]
    assert sorted(left, key=str) == sorted([(None, a), (None, b), (7, c), (8, d), (8, e)], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_copy_groups(docs).count() == 0
    assert simhash.drop_near_copies(docs).count() == 0


def test_odd_distances_are_refused(spark):
    with pytest.raises(ValueError):
        simhash.near_links(spark.range(1).select(F.col("id").alias("fingerprint")), 3)


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100)]
    star = [(1000, i) for i in range(1001, 1200)]
    links = spark.createDataFrame(chain + star + [(7, 7), (2000, 2001), (2001, 2000), (None, 3)], "a long, b long")
    rows = components(links).collect()
    roots = {r.node: r.root for r in rows}
    assert len(rows) == len(roots) == 101 + 200 + 2
    assert len({roots[i] for i in range(101)}) == len({roots[i] for i in range(1000, 1200)}) == 1
    assert len(set(roots.values())) == 3
    assert components(links.limit(0)).count() == 0
