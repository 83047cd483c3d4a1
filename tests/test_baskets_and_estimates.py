"""Basket mining against brute-force enumeration; estimates against exact answers."""

import itertools
import math
from collections import Counter

from pyspark.sql import functions as F

from retailstar.operators import approx, baskets
from retailstar.sources.tables import Tables, open_tables


def _tiny_tables(spark):
    # Made-up baskets: sale id -> products (a repeated line and an unknown product included).
    lines = {
        1: [1, 2, 3], 2: [1, 2], 3: [1, 2, 3, 3], 4: [2, 3], 5: [1, 3], 6: [1, 2, 3, 4],
        7: [4], 8: [1, 99], 9: [2, 4], 10: [1, 2, 4],
    }
    sale = spark.createDataFrame([(s, 1, 1, 1, None) for s in lines], "id bigint, id_customer bigint, id_branch bigint, id_employee bigint, sold_at timestamp")
    items = spark.createDataFrame([(s, p, 1) for s, ps in lines.items() for p in ps], "id_sale bigint, id_product bigint, quantity int")
    product = spark.createDataFrame([(p, f"P{p}", 1.0, 2.0, 1, 1) for p in (1, 2, 3, 4)], "id bigint, name string, cost_price double, sale_price double, id_product_group bigint, id_supplier bigint")
    tx = [frozenset(p for p in ps if p != 99) for ps in lines.values()]
    return Tables(spark, frames={"sale": sale, "sale_item": items, "product": product}), tx


def _support(tx):
    counts = Counter()
    for t in tx:
        for size in range(1, len(t) + 1):
            for combo in itertools.combinations(sorted(t), size):
                counts[combo] += 1
    return counts


def test_frequent_itemsets_match_enumeration(spark):
    tables, tx = _tiny_tables(spark)
    counts = _support(tx)
    for share in (0.2, 0.3):
        got = {tuple(r["items"]): (r["size"], r["freq"]) for r in baskets.frequent_itemsets(tables, share).collect()}
        want = {k: (len(k), v) for k, v in counts.items() if v >= share * len(tx)}
        assert got == want


def test_rules_and_pairs_match_enumeration(spark):
    tables, tx = _tiny_tables(spark)
    counts, n = _support(tx), len(tx)
    rules = {(tuple(r["antecedent"]), r["consequent"]): r for r in baskets.association_rules(tables, 0.2, 0.5).collect()}
    want = {}
    for items, freq in counts.items():
        if freq < 0.2 * n or len(items) < 2:
            continue
        for y in items:
            x = tuple(i for i in items if i != y)
            conf = freq / counts[x]
            if conf >= 0.5:
                want[(x, y)] = (conf, conf * n / counts[(y,)], freq / n)
    assert set(rules) == set(want)
    for key, (conf, lift, support) in want.items():
        r = rules[key]
        assert math.isclose(r["confidence"], conf) and math.isclose(r["lift"], lift) and math.isclose(r["support"], support)
    pairs = {(r["product_a"], r["product_b"]): r for r in baskets.product_pair_affinity(tables, 3).collect()}
    want_pairs = {k: v for k, v in counts.items() if len(k) == 2 and v >= 3}
    assert set(pairs) == set(want_pairs)
    for (a, b), v in want_pairs.items():
        assert pairs[(a, b)]["pair_sales"] == v
        assert math.isclose(pairs[(a, b)]["lift"], v * n / (counts[(a,)] * counts[(b,)]))


def test_estimates_within_bounds(spark, sf001):
    tables = open_tables(spark, sf001)
    sale = tables["sale"].where(F.col("id_branch").isNotNull())
    exact = dict(sale.groupBy("id_branch").agg(F.countDistinct("id_customer")).collect())
    for r in approx.approx_distinct_shoppers_per_branch(tables).collect():
        e = exact[r.branch_key]
        assert r.approx_customers == e if e < 100 else abs(r.approx_customers - e) <= 0.05 * e
    top = approx.approx_top_products(tables, 50).collect()
    assert len(top) == 50
    assert [r.approx_lines for r in top] == sorted((r.approx_lines for r in top), reverse=True)


def test_sample_is_repeatable_and_real(spark, sf001):
    tables = open_tables(spark, sf001)
    a = approx.sale_sample_by_branch(tables)
    b = approx.sale_sample_by_branch(tables)
    ids = [r.id for r in a.collect()]
    assert len(ids) == len(set(ids)) > 0
    assert sorted(ids) == sorted(r.id for r in b.collect())
    assert a.join(tables["sale"].select("id"), "id", "left_anti").count() == 0
    sales = tables["sale"].where("id_branch IS NOT NULL").groupBy("id_branch").agg(F.countDistinct("id").alias("n"))
    sizes = sales.join(a.groupBy("id_branch").agg(F.count("*").alias("k")), "id_branch", "left").fillna(0, ["k"])
    assert sizes.where("abs(k - 0.01 * n) >= 1").count() == 0


def test_basket_quantiles_within_rank_bounds(spark, sf001):
    from retailstar.operators.star import fact_sale

    tables = open_tables(spark, sf001)
    got = {r.branch_key: r for r in approx.approx_basket_value_quantiles(tables).collect()}
    baskets = (
        fact_sale(tables).where("branch_key IS NOT NULL").groupBy("branch_key", "sale_key")
        .agg(F.sum("amount_sale_price").alias("v")).where("v IS NOT NULL")
    )
    values = {}
    for r in baskets.collect():
        values.setdefault(r.branch_key, []).append(r.v)
    assert set(got) == set(values)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[key].baskets == n
        for q, est in ((0.5, got[key].p50), (0.9, got[key].p90)):
            lo = sum(1 for v in vs if v < est)
            hi = sum(1 for v in vs if v <= est)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (key, q)


def test_merged_sketches_estimate_all_stores(spark, sf001):
    tables = open_tables(spark, sf001)
    total = approx.merged_customer_estimate(approx.customer_sketches(tables)).first().approx_customers
    exact = tables["sale"].where("id_branch IS NOT NULL").select(F.countDistinct("id_customer")).first()[0]
    assert abs(total - exact) <= 0.05 * exact


def test_pairs_come_from_baskets_that_are_built_once(spark, sf001):
    pairs = baskets.product_pair_affinity(open_tables(spark, sf001))
    assert not any("sale_item" in file for file in pairs.inputFiles())
