"""Column rules and matched returns against plain Python, over made-up rows."""

import datetime as dt
import random
from collections import Counter

from retailstar.operators.returns import match_returns


def _expected_rules(rows, columns, most):
    out = set()
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            counts = Counter((row[i], row[j]) for row in rows if row[i] is not None and row[j] is not None)
            best = Counter()
            for (value, _), n in counts.items():
                best[value] = max(best[value], n)
            exceptions = counts.total() - best.total()
            if i != j and counts and exceptions <= most * counts.total() and 2 * len(best) <= counts.total():
                out.add((a, b, counts.total(), exceptions))
    return out


def _expected_matches(sales, lines):
    out, left = Counter(), {}
    for sale in sorted(set(sales), key=lambda s: (s[2], s[0])):
        units = {}
        for id_sale, product, quantity in lines:
            if id_sale == sale[0] and quantity:
                bought, returned = units.get(product, (0, 0))
                units[product] = (bought + max(quantity, 0), returned - min(quantity, 0))
        for product, (bought, returned) in units.items():
            stack = left.setdefault((sale[1], product), []) if sale[1] is not None else []
            for _ in range(returned):
                out[sale[0], product, stack.pop() if stack else None] += 1
            stack += [sale[0]] * bought
    return {(*key, n) for key, n in out.items()}


def test_returns_are_matched_unit_by_unit(spark):
    draw = random.Random(5)
    when = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(days=draw.randint(0, 30))
    sales = [(i, draw.choice([None, 1, 1, 2, 3]), when()) for i in range(150)]
    lines = [(draw.randint(0, 160), draw.choice([1, 1, 2, None]), draw.choice([None, 0, 1, 2, 5, -1, -2, -4])) for _ in range(700)]
    sale = spark.createDataFrame(sales + sales[:20], "id long, id_customer long, sold_at timestamp").repartition(3)
    got = match_returns(sale, spark.createDataFrame(lines, "id_sale long, id_product long, quantity int").repartition(3))
    expected = _expected_matches(sales, lines)
    assert len(expected) > 50
    rows = list(map(tuple, got.collect()))
    assert len(rows) == len(expected) and set(rows) == expected
    assert match_returns(sale.limit(0), spark.createDataFrame(lines[:1], "id_sale long, id_product long, quantity int")).count() == 0
