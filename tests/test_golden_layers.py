"""The layer pipeline on a small hand-written store, landed as ';' CSV files.

The names, prices and codes below are made up for the test.
"""

import os

import pytest
from pyspark.sql import functions as F

from retailstar.operators.normalize import MissingColumnsError
from retailstar.plans import layers
from retailstar.sources.lake import CONSOLIDATION, NORMALIZATION, Lake

LANDED = {
    "state": "id;name\n1;São Paulo\n2;Bahia\n",
    "city": "id;name;id_state\n10;Campinas;1\n11;Salvador;2\n12;Lost City;99\n",
    "zone": "id;name\n1;Norte\n2;Sul\n",
    "district": "id;name;id_city;id_zone\n100;Centro;10;2\n101;Barra;11;1\n102;No State;12;1\n103;No Zone;10;\n",
    "branch": "id;name;id_district\n1;Loja A;100\n2;Loja B;101\n3;Loja C;102\n",
    "marital_status": "id;name\n1;Solteiro\n2;Casado\n",
    "shopper": (
        "id;name;income;gender;id_district;id_marital_status\n"
        "1;C1;3500.50;F;100;1\n2;C2;4200.00;M;101;2\n3;C3;;;100;2\n"
        '4;"C4; Jr";1000.25;f;101;1\n5;C5;900.00;F;103;1\n6;C6;800.00;M;100;\n'
    ),
    "department": "id;name\n1;Vendas\n2;Caixa\n",
    "employee": "id;name;gender;id_department\n1;E1;F;1\n2;E2;M;2\n3;E3;M;9\n",
    "product_group": "id;name\n1;Bebidas\n2;Limpeza\n",
    "provider": "id;name\n1;S1\n2;S2\n",
    "product": (
        "id;name;cost_price;sale_price;id_product_group;id_supplier\n"
        "1;Café;2.50;4.00;1;2\n2;Sabão;1.25;2.00;2;1\n3;Chá;;3.50;1;9\n"
    ),
    "sale": "id;id_customer;id_branch;id_employee\n1;1;2;1\n2;5;3;3\n3;2;1;2\n4;;1;2\n",
    "sale_item": "id_sale;id_product;quantity\n1;1;2\n1;1;2\n1;2;-1\n2;3;4\n4;2;\n9;1;1\n1;9;1\n",
}

CODE_LISTS = ("state", "zone", "marital_status", "department", "product_group")

EXPECTED = {
    "fact_sale": [
        (1, 1, 2, 1, 1, 2, 2.5, 4.0, 5.0, 8.0),
        (1, 1, 2, 1, 1, 2, 2.5, 4.0, 5.0, 8.0),
        (1, 1, 2, 1, 2, -1, 1.25, 2.0, -1.25, -2.0),
        (2, 5, 3, 3, 3, 4, None, 3.5, None, 14.0),
        (4, None, 1, 2, 2, None, 1.25, 2.0, None, None),
    ],
    "dim_product": [(1, "Café", "Bebidas", "S2"), (2, "Sabão", "Limpeza", "S1")],
    "dim_customer": [
        (1, "C1", 3500.5, "Masculino", "Centro", "Solteiro", "Sul", "Campinas", "São Paulo"),
        (2, "C2", 4200.0, "Feminino", "Barra", "Casado", "Norte", "Salvador", "Bahia"),
        (3, "C3", None, "Feminino", "Centro", "Casado", "Sul", "Campinas", "São Paulo"),
        (4, "C4; Jr", 1000.25, "Feminino", "Barra", "Solteiro", "Norte", "Salvador", "Bahia"),
    ],
    "dim_branch": [
        (1, "Loja A", "Centro", "Sul", "Campinas", "São Paulo"),
        (2, "Loja B", "Barra", "Norte", "Salvador", "Bahia"),
    ],
    "dim_employee": [(1, "E1", "Vendas"), (2, "E2", "Caixa")],
}


def _ref_code_csv():
    lines = ["code_set;id;name"]
    for code_set in CODE_LISTS:
        for row in LANDED[code_set].strip().split("\n")[1:]:
            lines.append(f"{code_set};{row}")
    return "\n".join(lines) + "\n"


@pytest.fixture()
def lake(tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for name, text in LANDED.items():
        if name in CODE_LISTS:
            continue
        (landing / f"{name}.csv").write_text(text, encoding="utf-8")
    (landing / "ref_code.csv").write_text(_ref_code_csv(), encoding="utf-8")
    return Lake(str(tmp_path))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refresh_gives_the_golden_star_twice(spark, lake):
    for _ in range(2):
        counts = layers.refresh(spark, lake.root)
        assert counts == {k: len(v) for k, v in EXPECTED.items()}
        for name, rows in EXPECTED.items():
            got = spark.read.parquet(lake.table(CONSOLIDATION, name))
            assert _rows(got) == sorted(rows, key=repr), name


def test_normalization_recodes_only_named_tables(spark, lake):
    layers.normalize(spark, lake)
    shopper = spark.read.parquet(lake.table(NORMALIZATION, "shopper"))
    assert dict(shopper.select("id", "gender").collect()) == {
        1: "Masculino", 2: "Feminino", 3: "Feminino", 4: "Feminino", 5: "Masculino", 6: "Feminino"
    }
    sale = spark.read.parquet(lake.table(NORMALIZATION, "sale"))
    assert sale.count() == 4
    assert dict(sale.dtypes)["id"] == "int"


def test_wrong_delimiter_names_table_and_columns(spark, lake):
    bad = os.path.join(lake.layer("landing"), "sale.csv")
    with open(bad, "w", encoding="utf-8") as f:
        f.write("id,id_customer,id_branch,id_employee\n1,1,2,1\n")
    with pytest.raises(MissingColumnsError) as err:
        layers.normalize(spark, lake)
    assert err.value.missing == {"sale": ["id", "id_branch", "id_customer", "id_employee"]}
    assert "sale" in str(err.value)


def test_extra_column_passes_normalization_not_the_fact(spark, lake):
    path = os.path.join(lake.layer("landing"), "sale.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("id;id_customer;id_branch;id_employee;sold_at\n1;1;2;1;2025-01-01T10:00:00.000000Z\n")
    layers.refresh(spark, lake.root)
    assert "sold_at" in spark.read.parquet(lake.table(NORMALIZATION, "sale")).columns
    fact = spark.read.parquet(lake.table(CONSOLIDATION, "fact_sale"))
    assert "sold_at" not in fact.columns
    assert fact.where(F.col("sale_key") == 1).count() == 3


def test_missing_table_is_reported_by_consolidation(spark, lake, tmp_path):
    layers.normalize(spark, lake)
    other = Lake(str(tmp_path / "other"))
    for name in ("sale", "sale_item", "product"):
        spark.read.parquet(lake.table(NORMALIZATION, name)).write.parquet(other.table(NORMALIZATION, name))
    with pytest.raises(MissingColumnsError) as err:
        layers.consolidate(spark, other)
    assert "provider" in err.value.missing and err.value.missing["provider"] == ["id", "name"]


def test_csv_refresh_matches_direct_build_checksums(spark, sf001, tmp_path):
    from retailstar.operators.checksums import checksums
    from retailstar.operators.star import star_builders
    from retailstar.sources.tables import open_tables

    tables = open_tables(spark, sf001)
    lake = Lake(str(tmp_path / "lake"))
    layers.land(tables, lake)
    layers.refresh(spark, lake.root)
    stored = {n: spark.read.parquet(lake.table(CONSOLIDATION, n)) for n in EXPECTED}
    direct = {n: build(tables) for n, build in star_builders().items()}
    assert sorted(checksums(spark, stored).collect()) == sorted(checksums(spark, direct).collect())


def test_sorted_consolidation_orders_files_by_key(spark, sf001, tmp_path):
    from retailstar.sources.parquet import read_in_file_order
    from retailstar.sources.tables import open_tables

    lake = Lake(str(tmp_path / "lake"))
    layers.normalize_tables(open_tables(spark, sf001), lake)
    counts = layers.consolidate(spark, lake, sort=True)
    assert counts == {n: spark.read.parquet(lake.table(CONSOLIDATION, n)).count() for n in counts}
    for name, key in (("fact_sale", "sale_key"), ("dim_customer", "customer_key")):
        rows = read_in_file_order(spark, lake.table(CONSOLIDATION, name)).select("position", key).collect()
        keys = [r[1] for r in sorted(rows)]
        assert keys == sorted(keys) and [r[0] for r in sorted(rows)] == list(range(1, len(rows) + 1))


def test_orphan_lines_are_stored_next_to_the_fact(spark, lake):
    layers.refresh(spark, lake.root)
    orphans = spark.read.parquet(lake.table(CONSOLIDATION, layers.QUARANTINE_TABLE))
    assert sorted(tuple(r) for r in orphans.collect()) == [(1, 9, 1, "no_product"), (9, 1, 1, "no_sale")]


def test_normalize_with_a_known_schema(spark, lake):
    layers.normalize(spark, lake, schemas={"sale_item": "id_sale bigint, id_product bigint, quantity int"})
    lines = spark.read.parquet(lake.table(NORMALIZATION, "sale_item"))
    assert lines.dtypes == [("id_sale", "bigint"), ("id_product", "bigint"), ("quantity", "int")]
    assert lines.count() == 7
    assert dict(spark.read.parquet(lake.table(NORMALIZATION, "sale")).dtypes)["id"] == "int"
