"""Star schema jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.operators import mart, star
from retailstar.operators.incremental import fact_by_date
from retailstar.operators.layout import with_file_numbers
from retailstar.session import scratch_path
from retailstar.sources.parquet import stored_buckets, stored_layer
from retailstar.sources.tables import open_tables


def fact_sale(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact: one row per sale line whose sale and product exist."""
    return star.fact_sale(open_tables(spark, root))


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension with group and supplier names."""
    return star.dim_product(open_tables(spark, root))


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension with the production gender recode."""
    return star.dim_customer(open_tables(spark, root), "as_written")


def dim_customer_corrected(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension with the corrected gender recode."""
    return star.dim_customer(open_tables(spark, root), "corrected")


def dim_branch(spark: SparkSession, root: str) -> DataFrame:
    """The store dimension with its geography."""
    return star.dim_branch(open_tables(spark, root))


def dim_employee(spark: SparkSession, root: str) -> DataFrame:
    """The employee dimension with the department name."""
    return star.dim_employee(open_tables(spark, root))


def district_geography(spark: SparkSession, root: str) -> DataFrame:
    """Districts with zone, city and state names."""
    return star.district_geography(open_tables(spark, root))


def star_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Row count and an order-independent checksum of each of the five star tables."""
    from retailstar.operators.checksums import checksums

    tables = open_tables(spark, root)
    return checksums(spark, {name: build(tables) for name, build in star.star_builders().items()})


def sales_mart(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the wide table of all sale lines to ``target``, or else a new folder, and read it back."""
    return stored_layer(mart.sales_mart(open_tables(spark, root)), target or scratch_path(spark, "sales-mart"))


def fact_sale_bucketed(spark: SparkSession, root: str, buckets: int = 16) -> DataFrame:
    """The sales fact over sales and lines stored in buckets of the sale id, which meet without a shuffle."""
    tables = open_tables(spark, root)
    path = scratch_path(spark, "buckets")
    name = path.rsplit("/", 1)[1].replace("-", "_")
    bucketed = {
        table: stored_buckets(tables[table], f"{path}/{table}", f"{name}_{table}", key, buckets)
        for table, key in (("sale", "id"), ("sale_item", "id_sale"))
    }
    return star.fact_sale(tables.with_frames(**bucketed))


def fact_sale_lookup_layout(spark: SparkSession, root: str, target: str | None = None, cuts: int = 5) -> DataFrame:
    """Store the fact so that looking up a customer, a product or a day reads about one in ``cuts`` of its files.

    It goes to ``target``, or else a new folder, in about ``cuts``³ files.
    Columns: sale_key, customer_key, product_key, quantity, sale_date and
    file_no, which also names the file's folder.
    """
    columns = ("sale_key", "customer_key", "product_key", "quantity", "sale_date")
    fact = stored_layer(fact_by_date(open_tables(spark, root)).select(*columns), scratch_path(spark, "fact-by-date"))
    numbers = {"customer_key": F.col("customer_key"), "product_key": F.col("product_key"), "sale_date": F.unix_date("sale_date")}
    numbered = with_file_numbers(fact, numbers, cuts)
    path = target or scratch_path(spark, "fact-layout")
    # All rows of a file in one task, which then writes one file.
    numbered.repartition(cuts ** len(numbers), "file_no").write.mode("overwrite").partitionBy("file_no").parquet(path)
    return spark.read.schema(numbered.schema).parquet(path)
