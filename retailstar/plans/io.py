"""Jobs that exercise the landing and layer formats over a folder of source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.functions.recode import recode_gender
from retailstar.operators.normalize import apply_rules, default_rules
from retailstar.operators.star import fact_sale
from retailstar.plans.layers import land
from retailstar.session import scratch_path
from retailstar.sources.csv import inferred_types, read_csv, write_csv
from retailstar.sources.lake import LANDING, Lake
from retailstar.sources.parquet import read_in_file_order, write_layer
from retailstar.sources.tables import SOURCE_TABLES, open_tables
from retailstar.sources.views import query, register


def landing_csv_write(spark: SparkSession, root: str) -> DataFrame:
    """Write shopper as landing CSV and read it back with the same dialect and schema."""
    shopper = open_tables(spark, root)["shopper"]
    path = scratch_path(spark, "shopper-csv")
    write_csv(shopper, path)
    return read_csv(spark, path, schema=shopper.schema)


# Tables whose landed text is typed back by inference.
INFERRED_TABLES = ("sale", "sale_item", "shopper", "product")


def landing_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Land every source table as CSV, then list the tables found in the landing layer."""
    from retailstar.sources.discovery import discover

    lake = Lake(scratch_path(spark, "lake"))
    land(open_tables(spark, root), lake)
    return discover(spark, lake.layer(LANDING)).select("table_name").distinct()


def landing_csv_read(spark: SparkSession, root: str) -> DataFrame:
    """Land four tables as CSV and report the column types inferred from the text."""
    lake = Lake(scratch_path(spark, "lake"))
    land(open_tables(spark, root), lake, INFERRED_TABLES)
    parts = [
        inferred_types(spark, name, read_csv(spark, lake.table(LANDING, name)))
        for name in INFERRED_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


# An example of caller SQL over the bound tables: sales and lines per store.
STORE_ACTIVITY_SQL = """
SELECT b.id AS branch_id, b.name AS branch_name,
       count(DISTINCT s.id) AS sales, count(si.id_sale) AS lines
FROM sale s
JOIN branch b ON s.id_branch = b.id
LEFT JOIN sale_item si ON si.id_sale = s.id
GROUP BY b.id, b.name
"""


def layer_sql_query(spark: SparkSession, root: str, text: str = STORE_ACTIVITY_SQL) -> DataFrame:
    """Bind the source tables under their names and run SQL text over them."""
    register(open_tables(spark, root), SOURCE_TABLES)
    return query(spark, text)


def sorted_star_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact sorted by sale key; read back each row's position in file order."""
    path = scratch_path(spark, "fact-sorted")
    write_layer(fact_sale(open_tables(spark, root)), path, sort_by=["sale_key"])
    return read_in_file_order(spark, path).select("position", "sale_key")


def preview(df: DataFrame, order_by, n: int = 5) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a top-n, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def star_table_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five normalized shoppers by id, then by all other columns."""
    shopper = apply_rules("shopper", open_tables(spark, root)["shopper"], default_rules())
    order = ("id", "income", "id_district", "name", "gender", "id_marital_status", "email", "registered_at")
    return preview(shopper, [F.col(c).asc_nulls_last() for c in order])


def gender_recode_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Each shopper row's stored gender code and its corrected recode."""
    shopper = open_tables(spark, root)["shopper"]
    return shopper.select("id", F.col("gender").alias("code"), recode_gender("gender", "corrected").alias("gender"))
