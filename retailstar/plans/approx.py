"""Estimate and sampling jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailstar.operators import approx
from retailstar.sources.tables import open_tables


def approx_distinct_shoppers_per_branch(spark: SparkSession, root: str) -> DataFrame:
    """Sales and an estimate of distinct customers per store."""
    return approx.approx_distinct_shoppers_per_branch(open_tables(spark, root))


def approx_basket_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile basket value per store, from a quantile sketch."""
    return approx.approx_basket_value_quantiles(open_tables(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` products on the most fact lines, with their line counts."""
    return approx.approx_top_products(open_tables(spark, root))


def sale_sample_by_branch(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable Bernoulli sample of each store's sales."""
    return approx.sale_sample_by_branch(open_tables(spark, root))
