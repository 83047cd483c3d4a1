"""Wide sales tables for reporting tools: every line with what is known about it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions.amounts import line_amount
from retailstar.functions.recode import recode_gender
from retailstar.operators.joins import join_lines
from retailstar.operators.reports import branch_states
from retailstar.session import scratch_path
from retailstar.sources.parquet import stored_layer
from retailstar.sources.tables import Tables


def attach(df: DataFrame, parent: DataFrame, foreign_key: str, columns: Mapping[str, str]) -> DataFrame:
    """Add parent columns (renamed by ``columns``) and keep every row of ``df`` exactly once.

    A NULL or missing reference gives NULLs. Of several parent rows under one
    id, the one with the smallest values, NULL last, counts for all.
    """
    key = f"__key_{foreign_key}"
    values = F.struct(*[part for c in columns for part in (F.col(c).isNull().alias(f"__no_{c}"), F.col(c))])
    once = parent.groupBy(F.col("id").alias(key)).agg(F.min(values).alias("__row"))
    once = once.select(key, *[F.col(f"__row.{c}").alias(name) for c, name in columns.items()])
    return df.join(once, df[foreign_key] == once[key], "left").drop(key)


def sales_mart(tables: Tables) -> DataFrame:
    """All sale lines with their store, product, staff and customer attributes: none lost, none multiplied.

    Only keys are shuffled: sales get their customer's gender before they meet
    their lines, which are several times as many, and names come last. The
    parents with their names are stored first, so that Spark knows how small
    they are and sends them to the lines. Names stay as stored; the gender
    recode is the corrected one.
    """
    stored = lambda df, name: stored_layer(df, scratch_path(df.sparkSession, name))
    employee = attach(tables["employee"], tables.code_list("department"), "id_department", {"name": "department_name"})
    employee = stored(employee.select("id", "department_name"), "mart-employees")
    district = attach(tables["district"], tables["city"], "id_city", {"name": "city_name"})
    branch = attach(tables["branch"], district, "id_district", {"city_name": "city_name"})
    branch = attach(branch.withColumn("__branch", F.col("id")), branch_states(tables).withColumnRenamed("branch_key", "id"), "__branch", {"state_name": "state_name"})
    branch = stored(branch.select("id", "name", "city_name", "state_name"), "mart-stores")
    product = attach(tables["product"], tables.code_list("product_group"), "id_product_group", {"name": "product_group_name"})
    product = attach(product, tables["provider"], "id_supplier", {"name": "supplier_name"})
    product = stored(product.drop("id_product_group", "id_supplier"), "mart-products")
    shopper = tables["shopper"].select("id", recode_gender("gender", "corrected").alias("gender"))
    sale = attach(
        tables["sale"].select("id").distinct(), tables["sale"], "id",
        {"sold_at": "sold_at", "id_customer": "customer_key", "id_branch": "branch_key", "id_employee": "employee_key"},
    ).withColumnRenamed("id", "__sale")
    sale = attach(sale, shopper, "customer_key", {"gender": "gender"})
    lines = tables["sale_item"].select(F.col("id_sale").alias("sale_key"), F.col("id_product").alias("product_key"), "quantity")
    lines = lines.join(sale, lines["sale_key"] == sale["__sale"], "left")
    names = {"name": "product_name", "product_group_name": "product_group_name", "supplier_name": "supplier_name"}
    lines = attach(lines, product, "product_key", names | {"cost_price": "cost_price", "sale_price": "sale_price"})
    lines = attach(lines, employee, "employee_key", {"department_name": "department_name"})
    return attach(lines, branch, "branch_key", {"name": "branch_name", "city_name": "city_name", "state_name": "state_name"}).select(
        "sale_key", "product_key", "quantity", "sold_at", "customer_key", "branch_key", "employee_key",
        "product_name", "product_group_name", "supplier_name",
        line_amount("quantity", "cost_price").alias("amount_cost_price"),
        line_amount("quantity", "sale_price").alias("amount_sale_price"),
        "branch_name", "city_name", "state_name", "department_name", "gender",
    )


def fact_sale_at_prices(tables: Tables, prices: DataFrame) -> DataFrame:
    """The sales fact with the prices that applied when each sale was made, and ``sold_at``.

    ``prices`` has id_product, valid_from, cost_price and sale_price: a product's
    prices hold from ``valid_from`` up to its next row. Before the first one, and
    where a price is NULL, price and amount are NULL. A product's price changes
    travel as one array, so each line meets one row however many there are.
    """
    sale = tables["sale"].select(
        F.col("id").alias("sale_key"), "sold_at", F.col("id_customer").alias("customer_key"),
        F.col("id_branch").alias("branch_key"), F.col("id_employee").alias("employee_key"),
    )
    changes = prices.groupBy("id_product").agg(
        F.sort_array(F.collect_list(F.struct("valid_from", "cost_price", "sale_price"))).alias("changes")
    )
    product = tables["product"].select(F.col("id").alias("product_key"))
    product = product.join(changes, product["product_key"] == changes["id_product"], "left").drop("id_product")
    lines = join_lines(sale, tables["sale_item"].select("id_sale", "id_product", "quantity"), "sale_key", "id_sale")
    past = F.filter("changes", lambda change: change["valid_from"] <= F.col("sold_at"))
    return (
        lines.join(product, lines["id_product"] == product["product_key"])
        .withColumn("price", F.try_element_at(past, F.lit(-1)))
        .select("*", "price.cost_price", "price.sale_price")
        .select(
            "sale_key", "sold_at", "customer_key", "branch_key", "employee_key", "product_key", "quantity",
            "cost_price", "sale_price",
            line_amount("quantity", "cost_price").alias("amount_cost_price"),
            line_amount("quantity", "sale_price").alias("amount_sale_price"),
        )
    )
