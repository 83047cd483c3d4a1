"""Data-quality jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailstar.operators import quality
from retailstar.sources.tables import open_tables


def orphan_sale_items(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines whose sale or product does not exist, with the reason."""
    return quality.orphan_sale_items(open_tables(spark, root))


def dangling_reference_report(spark: SparkSession, root: str) -> DataFrame:
    """NULL and dangling foreign keys for every reference between the tables."""
    return quality.dangling_reference_report(open_tables(spark, root))


def duplicate_sale_item_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines stored two or more times with identical values (NULL equals NULL)."""
    return quality.duplicate_sale_item_lines(open_tables(spark, root))


def duplicate_parent_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids occurring more than once in a parent table, with copies and versions."""
    return quality.duplicate_parent_ids(open_tables(spark, root))


def gender_code_profile(spark: SparkSession, root: str) -> DataFrame:
    """Raw gender codes of shoppers and employees with both recode presets."""
    return quality.gender_code_profile(open_tables(spark, root))


def star_row_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each star table's base that survive its joins, and the rows it yields."""
    return quality.star_row_accounting(open_tables(spark, root))


def invalid_measure_lines(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines per measure issue; the fact itself keeps all of them."""
    return quality.invalid_measure_lines(open_tables(spark, root))


def late_arriving_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose time is more than the threshold before that of an earlier-arrived sale."""
    return quality.late_arriving_sales(open_tables(spark, root))


def sales_without_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sales with no line in sale_item; they produce nothing in the fact."""
    return quality.sales_without_lines(open_tables(spark, root))


def customers_without_sales(spark: SparkSession, root: str) -> DataFrame:
    """Registered customer ids that never appear on a sale."""
    return quality.customers_without_sales(open_tables(spark, root))


def products_never_sold(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue products that appear in no fact line (lines of missing sales do not count)."""
    return quality.products_never_sold(open_tables(spark, root))
