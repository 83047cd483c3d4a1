"""Sales report jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailstar.operators import reports
from retailstar.sources.tables import open_tables


def revenue_by_branch(spark: SparkSession, root: str) -> DataFrame:
    """Sales, lines, quantity, revenue and cost per store (NULL store is a group)."""
    return reports.revenue_by_branch(open_tables(spark, root))


def revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and distinct sales per state of the sale's store (NULL is a group)."""
    return reports.revenue_by_state(open_tables(spark, root))


def margin_by_product_group(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost and gross margin per product group id, as stored on the product."""
    return reports.margin_by_product_group(open_tables(spark, root))


def supplier_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, lines and distinct products sold per supplier id."""
    return reports.supplier_revenue(open_tables(spark, root))


def employee_sales_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Employees ranked by revenue within their department (NULL revenue last)."""
    return reports.employee_sales_ranking(open_tables(spark, root))


def top_products_per_group(spark: SparkSession, root: str) -> DataFrame:
    """The ``n`` best-selling products by revenue in each product group."""
    return reports.top_products_per_group(open_tables(spark, root))


def customer_lifetime_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: sales, lines, revenue and first and last purchase times."""
    return reports.customer_lifetime_spend(open_tables(spark, root))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Number of sales per count of fact lines in the sale."""
    return reports.basket_size_distribution(open_tables(spark, root))


def sales_by_marital_status_gender(spark: SparkSession, root: str) -> DataFrame:
    """Customers and revenue per (marital status, recoded gender) of the customer dimension."""
    return reports.sales_by_marital_status_gender(open_tables(spark, root))


def income_band_spend(spark: SparkSession, root: str) -> DataFrame:
    """Customers and revenue per monthly income band of the customer dimension."""
    return reports.income_band_spend(open_tables(spark, root))


def revenue_rollup_geography(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and distinct sales by district, city, state and in total."""
    return reports.revenue_rollup_geography(open_tables(spark, root))


def product_group_state_cube(spark: SparkSession, root: str) -> DataFrame:
    """Lines and revenue over product group × store state, with every subtotal."""
    return reports.product_group_state_cube(open_tables(spark, root))


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sales, lines and revenue per UTC calendar day."""
    return reports.daily_revenue(open_tables(spark, root))


def cumulative_branch_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue per store with its running total since the store's first day."""
    return reports.cumulative_branch_revenue(open_tables(spark, root))


def hour_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sales and revenue by UTC weekday (1 = Monday) and hour."""
    return reports.hour_of_day_profile(open_tables(spark, root))


def branch_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per store and its growth over the calendar month before."""
    return reports.branch_month_over_month(open_tables(spark, root))


def pareto_products(spark: SparkSession, root: str) -> DataFrame:
    """The top products by revenue until they make ``share`` of all revenue."""
    return reports.pareto_products(open_tables(spark, root))


def product_return_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per product: lines, return lines (negative quantity), quantities sold and returned."""
    return reports.product_return_rate(open_tables(spark, root))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each monthly cohort of new customers still buying n months later."""
    return reports.customer_cohort_retention(open_tables(spark, root))
