"""Duplicate-customer candidates against a plain Python pairing of the odd tables."""

import itertools
import os
import unicodedata

import pandas as pd

from retailstar.operators.customers import shopper_duplicate_candidates
from retailstar.operators.masters import customer_masters, group_sales, with_master_customers
from retailstar.sources.tables import open_tables


def _key(name, email):
    return " ".join(unicodedata.normalize("NFKC", name).casefold().split()), email.casefold()


def test_pairs_match_brute_force(spark, odd):
    got = {tuple(r) for r in shopper_duplicate_candidates(open_tables(spark, odd)).collect()}
    shopper = pd.read_parquet(os.path.join(odd, "shopper.parquet"), columns=["id", "name", "email"])
    groups = {}
    for row in shopper.dropna(subset=["name", "email"]).itertuples():
        name, email = _key(row.name, row.email)
        groups.setdefault((name, email), set()).add(int(row.id))
    want = set()
    for (name, _), ids in groups.items():
        for a, b in itertools.combinations(sorted(ids), 2):
            want.add((a, b, name))
    assert got == want and len(want) > 0


def test_matches_chain_to_one_master(spark):
    # Made-up customers: ids 9 to 30 chain by alternating shared names and emails, row 40 repeats, 50 has no email.
    chain = [(i, f"Ana {i // 2}", f"a{i // 2}@x") for i in range(9, 31)] + [(i + 1, f" ANA {i // 2}", f"A{i // 2}@x") for i in range(9, 30)]
    rows = chain + [(40, "Rui", "r@x"), (40, "Rui", "r@x"), (50, "Rui", None)]
    masters = customer_masters(spark.createDataFrame(rows, "id bigint, name string, email string"))
    sale = spark.createDataFrame([(1, 30), (1, 30), (2, 9), (3, None), (4, 77), (5, 40)], "id bigint, id_customer bigint")
    merged = with_master_customers(sale, masters)
    assert sorted(merged.collect(), key=str) == sorted([(1, 9), (1, 9), (2, 9), (3, None), (4, 77), (5, 40)], key=str)
    got = sorted(tuple(r) for r in group_sales(masters, merged).collect())
    assert got == [(i, 9, 22, 2) for i in range(9, 31)] + [(40, 40, 1, 1), (50, 50, 1, 0)]
