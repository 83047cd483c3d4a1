"""Small random source tables, made up for tests: repeated rows, repeated ids, NULL and dangling references."""

from __future__ import annotations

import datetime as dt
import random

from retailstar.sources.tables import CODE_SETS

SCHEMAS = {
    "ref_code": "code_set string, id long, name string",
    "city": "id long, name string, id_state long",
    "district": "id long, name string, id_city long, id_zone long",
    "branch": "id long, name string, id_district long",
    "provider": "id long, name string",
    "product": "id long, name string, cost_price double, sale_price double, id_product_group long, id_supplier long",
    "shopper": "id long, name string, income double, gender string, id_district long, id_marital_status long, email string",
    "employee": "id long, name string, gender string, id_department long",
    "sale": "id long, id_customer long, id_branch long, id_employee long, sold_at timestamp",
    "sale_item": "id_sale long, id_product long, quantity int",
}


def made_up_tables(draw: random.Random) -> dict[str, list[tuple]]:
    """Rows of each source table."""
    name = lambda: draw.choice(["Ana", "Zé ", "", None, "Loja 1", "x;y"])
    ref = lambda n: draw.choice([None, *range(n + 1), *range(n)])
    price = lambda: draw.choice([None, 1.5, 2.25, 10.0])
    when = lambda: dt.datetime(2026, 1, 1) + dt.timedelta(hours=draw.randint(0, 200))
    rows = {
        "ref_code": [(code_set, i, f"{code_set} {i}") for code_set in CODE_SETS for i in (0, 1, 2, 2)],
        "city": [(i, name(), ref(3)) for i in range(6)],
        "district": [(i, name(), ref(6), ref(3)) for i in range(10)],
        "branch": [(i, name(), ref(10)) for i in range(6)],
        "provider": [(i, name()) for i in range(6)],
        "product": [(i, name(), price(), price(), ref(3), ref(6)) for i in range(15)],
        "shopper": [(i, name(), price(), draw.choice(["F", "M", None]), ref(10), ref(3), f"{i}@example.com") for i in range(20)],
        "employee": [(i, name(), draw.choice(["F", "M"]), ref(3)) for i in range(8)],
        "sale": [(i, ref(20), ref(6), ref(8), when()) for i in range(40)],
        "sale_item": [(ref(40) or 0, ref(15) or 0, draw.choice([None, 1, 2, -1])) for _ in range(120)],
    }
    return {table: found + draw.sample(found, 2) for table, found in rows.items()}
