"""Customer behaviour jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailstar.operators import customers
from retailstar.operators.returns import match_returns
from retailstar.sources.tables import open_tables


def customer_purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per customer with two or more sales: the longest and the mean gap between purchases."""
    return customers.customer_purchase_gaps(open_tables(spark, root))


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score customers 1 to 5 on recency, frequency and monetary value."""
    return customers.customer_rfm_scores(open_tables(spark, root))


def shopper_duplicate_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of customer ids that share a normalized name and a case-folded email."""
    return customers.shopper_duplicate_candidates(open_tables(spark, root))


def return_purchase_matching(spark: SparkSession, root: str) -> DataFrame:
    """Which sale each returned unit of the earlier years was bought in."""
    tables = open_tables(spark, root)
    return match_returns(tables["past_sale"], tables["past_sale_item"])
