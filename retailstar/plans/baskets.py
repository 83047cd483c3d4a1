"""Market-basket jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailstar.operators import baskets
from retailstar.sources.tables import open_tables


def product_pair_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs bought together in at least ``min_sales`` sales, with lift."""
    return baskets.product_pair_affinity(open_tables(spark, root))


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Every product set contained in at least ``min_support`` of the transactions."""
    return baskets.frequent_itemsets(open_tables(spark, root))


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules X → y over the frequent sets, with confidence, lift and support."""
    return baskets.association_rules(open_tables(spark, root))
