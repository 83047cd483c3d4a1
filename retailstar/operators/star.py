"""The sales star schema: one fact table and four dimensions.

Each builder takes a mapping from table name to DataFrame (see
``retailstar.sources.tables.Tables``) and returns a lazy plan. Names and values
are kept exactly as stored: no trimming, case change or deduplication. Inner
joins drop rows with a NULL or dangling reference at any hop, and repeated
parent ids multiply rows, as in the original pipeline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.amounts import line_amount
from retailstar.functions.recode import recode_gender
from retailstar.operators.joins import flatten, join_lines, lookup
from retailstar.sources.tables import CODE_SETS, SEPARATE_NAMES, Tables

STAR_TABLES = ("fact_sale", "dim_product", "dim_customer", "dim_branch", "dim_employee")

FACT_COLUMNS = (
    "sale_key",
    "customer_key",
    "branch_key",
    "employee_key",
    "product_key",
    "quantity",
    "cost_price",
    "sale_price",
    "amount_cost_price",
    "amount_sale_price",
)

# Input columns each star table reads, by table. ref_code stands for the five
# code lists.
REQUIRED_COLUMNS = {
    "ref_code": ("code_set", "id", "name"),
    "city": ("id", "name", "id_state"),
    "district": ("id", "name", "id_city", "id_zone"),
    "branch": ("id", "name", "id_district"),
    "provider": ("id", "name"),
    "product": ("id", "name", "cost_price", "sale_price", "id_product_group", "id_supplier"),
    "shopper": ("id", "name", "income", "gender", "id_district", "id_marital_status"),
    "employee": ("id", "name", "gender", "id_department"),
    "sale": ("id", "id_customer", "id_branch", "id_employee"),
    "sale_item": ("id_sale", "id_product", "quantity"),
}
# The same for a database that keeps each code list in a table of its own.
REQUIRED_SEPARATE_COLUMNS = {code_set: ("id", "name") for code_set in CODE_SETS} | {
    SEPARATE_NAMES.get(table, table): columns for table, columns in REQUIRED_COLUMNS.items() if table != "ref_code"
}

# What each star table is joined from, each source once; code lists are sources of their own.
STAR_SOURCES = {
    "fact_sale": ("sale", "sale_item", "product"),
    "dim_product": ("product", "product_group", "provider"),
    "dim_customer": ("shopper", "marital_status", "district", "city", "state", "zone"),
    "dim_branch": ("branch", "district", "city", "state", "zone"),
    "dim_employee": ("employee", "department"),
}


def _fact_sources(tables: Tables, extra_sale_columns: Sequence[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sales, lines and products with the columns that the fact takes from them."""
    sale = tables["sale"].select(
        F.col("id").alias("sale_key"),
        F.col("id_customer").alias("customer_key"),
        F.col("id_branch").alias("branch_key"),
        F.col("id_employee").alias("employee_key"),
        *[F.col(c) for c in extra_sale_columns],
    )
    lines = tables["sale_item"].select("id_sale", "id_product", "quantity")
    product = tables["product"].select(
        F.col("id").alias("product_key"), "cost_price", "sale_price"
    )
    return sale, lines, product


def _amounts() -> list[Column]:
    return [
        line_amount("quantity", "cost_price").alias("amount_cost_price"),
        line_amount("quantity", "sale_price").alias("amount_sale_price"),
    ]


def fact_sale(tables: Tables, extra_sale_columns: Sequence[str] = ()) -> DataFrame:
    """One row per sale line whose sale and product exist: five keys, five measures.

    ``extra_sale_columns`` carries more sale columns (such as ``sold_at``) onto
    each row, so reports need not join the sale table a second time.
    The line-to-sale join is a shuffle join on the sale id (both sides grow);
    the product side is left to Spark, which broadcasts it while it is small.
    """
    sale, lines, product = _fact_sources(tables, extra_sale_columns)
    joined = join_lines(sale, lines, key="sale_key", foreign_key="id_sale")
    joined = joined.join(product, joined["id_product"] == product["product_key"], "inner")
    return joined.select(*FACT_COLUMNS[:8], *_amounts(), *extra_sale_columns)


def fact_sale_with_orphans(tables: Tables, orphan: str, extra_sale_columns: Sequence[str] = ()) -> DataFrame:
    """The rows of ``fact_sale``, and once each the lines whose sale or product is missing.

    The column ``orphan`` is true for the latter, which have only their two ids
    and their quantity. One join with the sales finds both.
    """
    sale, lines, product = _fact_sources(tables, extra_sale_columns)
    copy = F.row_number().over(Window.partitionBy("product_key").orderBy("product_key"))
    product = product.where(F.col("product_key").isNotNull()).withColumn("__copy", copy)
    joined = lines.join(product, lines["id_product"] == product["product_key"], "left")
    # Without its product a line meets no sale, so that repeated sales do not repeat it.
    found = (joined["id_sale"] == sale["sale_key"]) & joined["product_key"].isNotNull()
    joined = joined.join(sale, found, "left").withColumn(orphan, F.col("sale_key").isNull())
    joined = joined.where(~F.col(orphan) | F.col("__copy").isNull() | (F.col("__copy") == 1))
    joined = joined.withColumns({"sale_key": F.col("id_sale"), "product_key": F.col("id_product")})
    return joined.select(*FACT_COLUMNS[:8], *_amounts(), *extra_sale_columns, orphan)


def dim_product(tables: Tables) -> DataFrame:
    """Each product with its product group name and supplier name."""
    product = tables["product"].select(
        F.col("id").alias("product_key"),
        F.col("name").alias("product_name"),
        "id_product_group",
        "id_supplier",
    )
    out = lookup(
        product,
        tables.code_list("product_group"),
        "id_product_group",
        {"name": "product_group_name"},
    )
    out = lookup(out, tables["provider"], "id_supplier", {"name": "supplier_name"})
    return out.select("product_key", "product_name", "product_group_name", "supplier_name")


def district_geography(tables: Tables) -> DataFrame:
    """Each district with its zone, city and state names.

    The geography is fixed-size, so it is flattened once here and then
    broadcast to the customer and branch dimensions.
    """
    district = tables["district"].select(
        F.col("id").alias("district_key"),
        F.col("name").alias("district_name"),
        "id_city",
        "id_zone",
    )
    out = flatten(
        district,
        [
            (tables["city"], "id_city", {"name": "city_name", "id_state": "id_state"}),
            (tables.code_list("state"), "id_state", {"name": "state_name"}),
            (tables.code_list("zone"), "id_zone", {"name": "zone_name"}),
        ],
    )
    return out.select("district_key", "district_name", "zone_name", "city_name", "state_name")


def _with_geography(df: DataFrame, tables: Tables, foreign_key: str) -> DataFrame:
    geo = district_geography(tables)
    return df.join(geo, df[foreign_key] == geo["district_key"], "inner")


def dim_customer(tables: Tables, gender_preset: str = "as_written") -> DataFrame:
    """Each customer with income, recoded gender, marital status and geography.

    ``gender_preset`` chooses the recode applied to the raw shopper table (see
    ``retailstar.functions.recode.GENDER_PRESETS``); None keeps the stored value,
    for a shopper table that was already recoded by normalization.
    """
    shopper = tables["shopper"]
    gender = F.col("gender") if gender_preset is None else recode_gender("gender", gender_preset)
    base = shopper.select(
        F.col("id").alias("customer_key"),
        F.col("name").alias("customer_name"),
        "income",
        gender.alias("gender"),
        "id_district",
        "id_marital_status",
    )
    out = lookup(
        base,
        tables.code_list("marital_status"),
        "id_marital_status",
        {"name": "marital_status"},
    )
    out = _with_geography(out, tables, "id_district")
    return out.select(
        "customer_key",
        "customer_name",
        "income",
        "gender",
        "district_name",
        "marital_status",
        "zone_name",
        "city_name",
        "state_name",
    )


def dim_branch(tables: Tables) -> DataFrame:
    """Each store with its district, zone, city and state names."""
    branch = tables["branch"].select(
        F.col("id").alias("branch_key"), F.col("name").alias("branch_name"), "id_district"
    )
    out = _with_geography(branch, tables, "id_district")
    return out.select(
        "branch_key", "branch_name", "district_name", "zone_name", "city_name", "state_name"
    )


def dim_employee(tables: Tables) -> DataFrame:
    """Each employee with the name of their department."""
    employee = tables["employee"].select(
        F.col("id").alias("employee_key"), F.col("name").alias("employee_name"), "id_department"
    )
    out = lookup(
        employee,
        tables.code_list("department"),
        "id_department",
        {"name": "department_name"},
    )
    return out.select("employee_key", "employee_name", "department_name")


def star_builders(gender_preset: str | None = "as_written"):
    """The five star tables by name, as functions of the tables."""
    return {
        "fact_sale": fact_sale,
        "dim_product": dim_product,
        "dim_customer": lambda t: dim_customer(t, gender_preset),
        "dim_branch": dim_branch,
        "dim_employee": dim_employee,
    }
