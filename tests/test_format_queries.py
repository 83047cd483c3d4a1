"""Format jobs over the sf0.01 tables against plain expectations."""

import os

import pandas as pd

from retailstar.plans import io


def test_landing_csv_read_types(spark, sf001):
    got = [tuple(r) for r in io.landing_csv_read(spark, sf001).collect()]
    want = {
        "sale": ["id INT", "id_customer INT", "id_branch INT", "id_employee INT", "sold_at TIMESTAMP"],
        "sale_item": ["id_sale INT", "id_product INT", "quantity INT"],
        "shopper": ["id INT", "name STRING", "income DOUBLE", "gender STRING", "id_district INT",
                    "id_marital_status INT", "email STRING", "registered_at TIMESTAMP"],
        "product": ["id INT", "name STRING", "cost_price DOUBLE", "sale_price DOUBLE",
                    "id_product_group INT", "id_supplier INT"],
    }
    expected = [
        (table, i + 1, *col.split(" ")) for table, cols in want.items() for i, col in enumerate(cols)
    ]
    assert sorted(got) == sorted(expected)


def test_star_table_preview_is_the_first_five(spark, sf001):
    got = [tuple(r) for r in io.star_table_preview(spark, sf001).collect()]
    shopper = pd.read_parquet(os.path.join(sf001, "shopper.parquet"))
    shopper["gender"] = shopper["gender"].map(lambda g: "Masculino" if g == "F" else "Feminino")
    top = shopper.sort_values(["id", "income", "id_district", "name"], na_position="last").head(5)
    assert [r[0] for r in got] == list(top["id"])
    assert [r[3] for r in got] == list(top["gender"])
    assert [r[1] for r in got] == list(top["name"])
