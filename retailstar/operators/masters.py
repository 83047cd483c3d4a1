"""One master id for each customer who is recorded under several."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.operators.components import components
from retailstar.operators.customers import match_keys


def customer_masters(shopper: DataFrame) -> DataFrame:
    """One row per distinct id: id, master_id (the smallest id of its group) and group_ids.

    Ids match if they share a normalized name and email, and matches chain. Each
    id is linked to the smallest one with its key, so that a key shared by many
    records gives as many links, not all pairs.
    """
    keyed = match_keys(shopper)
    first = keyed.groupBy("match_name", "match_email").agg(F.min("id").alias("b"))
    roots = components(keyed.join(first, ["match_name", "match_email"]).select(F.col("id").alias("a"), "b"))
    ids = shopper.select("id").distinct()
    ids = ids.join(roots, ids["id"] == roots["node"], "left").select("id", F.coalesce("root", "id").alias("root"))
    groups = ids.groupBy("root").agg(F.min("id").alias("master_id"), F.count(F.lit(1)).alias("group_ids"))
    return ids.join(groups, "root").select("id", "master_id", "group_ids")


def with_master_customers(sale: DataFrame, masters: DataFrame) -> DataFrame:
    """The sales with each ``id_customer`` replaced by its master id; NULL and unknown customers stay."""
    known = masters.select(F.col("id").alias("__known"), "master_id")
    joined = sale.join(known, sale["id_customer"] == known["__known"], "left")
    customer = F.coalesce("master_id", "id_customer").alias("id_customer")
    return joined.select(*[customer if c == "id_customer" else sale[c] for c in sale.columns])


def group_sales(masters: DataFrame, merged_sale: DataFrame) -> DataFrame:
    """``masters`` with ``group_sales``, the distinct sales of all ids in the group."""
    sales = merged_sale.groupBy(F.col("id_customer").alias("master_id")).agg(F.countDistinct("id").alias("group_sales"))
    return masters.join(sales, "master_id", "left").select(
        "id", "master_id", "group_ids", F.coalesce("group_sales", F.lit(0)).alias("group_sales")
    )
