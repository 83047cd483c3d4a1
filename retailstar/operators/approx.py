"""Cheap, mergeable estimates and repeatable samples over the sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.operators.reports import product_sales
from retailstar.operators.star import fact_sale
from retailstar.sources.tables import Tables

# HyperLogLog sketch size (log2 of buckets): relative error about 0.8%.
HLL_LG_K = 14
# Parts of a store's sales that are counted on their own to find where its sample ends.
SAMPLE_SLICES = 4096


def customer_sketches(tables: Tables, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per store: exact sale count and a HyperLogLog sketch of its customers.

    Sketches of several stores or periods merge with ``hll_union_agg``
    without rereading any sale. Small sets are kept exactly by the sketch.
    """
    sale = tables["sale"].where(F.col("id_branch").isNotNull())
    return sale.groupBy(F.col("id_branch").alias("branch_key")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.hll_sketch_agg(F.col("id_customer"), lg_k).alias("customer_sketch"),
    )


def approx_distinct_shoppers_per_branch(tables: Tables) -> DataFrame:
    """Sales and an estimate of distinct customers per store."""
    sketches = customer_sketches(tables)
    return sketches.select(
        "branch_key", "sales", F.hll_sketch_estimate("customer_sketch").cast("bigint").alias("approx_customers")
    )


def approx_basket_value_quantiles(tables: Tables, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile basket value per store, from a quantile sketch.

    A basket's value is the sum of its non-NULL line amounts; baskets without
    one are left out. The sketch's rank error is at most n / ``accuracy``.
    """
    baskets = (
        fact_sale(tables)
        .where(F.col("branch_key").isNotNull())
        .groupBy("branch_key", "sale_key")
        .agg(F.sum("amount_sale_price").alias("value"))
        .where(F.col("value").isNotNull())
    )
    q = baskets.groupBy("branch_key").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.percentile_approx("value", [0.5, 0.9], accuracy).alias("__q"),
    )
    return q.select("branch_key", "baskets", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))


def approx_top_products(tables: Tables, k: int = 50) -> DataFrame:
    """The ``k`` products on the most fact lines, with their line counts.

    Counting per product is one aggregation that Spark combines map-side, so
    it costs one pass and a shuffle of one row per product and partition; the
    counts are exact, well inside an error bound of N/k. The top ``k`` are
    then taken without sorting all products.
    """
    counts = product_sales(tables).groupBy("product_key").agg(F.sum("lines").alias("approx_lines"))
    return counts.orderBy(F.col("approx_lines").desc(), F.col("product_key").asc()).limit(k)


def sale_sample_by_branch(tables: Tables, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable sample of each store's sales, of ``fraction`` of them to within one sale.

    A store's sales are taken in the order of a seeded hash of their ids, so each
    has the same chance, and the same seed and input give the same sample on any
    cluster. A fraction of a sale is rounded up with that chance. Exact copies
    of a sale count once.

    Counts per store and slice of the hash range show which slices are taken
    whole and which one in part. Only sales in those are moved and ranked, each
    slice on its own, so a store with a large share of all sales is no hot spot.
    """
    sale = tables["sale"].where(F.col("id_branch").isNotNull())
    sale = sale.select("id", "id_customer", "id_branch", "id_employee", "sold_at")
    draw = F.xxhash64("id", F.lit(seed))
    slice_of = F.pmod(draw, F.lit(SAMPLE_SLICES)).alias("slice")
    slices = sale.select("id", "id_branch").distinct().groupBy("id_branch", slice_of).agg(F.count(F.lit(1)).alias("n"))
    store = Window.partitionBy("id_branch")
    before = F.sum("n").over(store.orderBy("slice")) - F.col("n")
    chance = F.pmod(F.xxhash64("id_branch", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    wanted = F.floor(F.sum("n").over(store) * fraction + chance)
    taken = slices.select("id_branch", "slice", (wanted - before).alias("still")).where("still > 0")
    ranked = Window.partitionBy("id_branch", "slice").orderBy(draw, "id")
    return (
        sale.withColumn("slice", slice_of)
        .join(taken, ["id_branch", "slice"])
        .dropDuplicates(["id"])
        .withColumn("place", F.row_number().over(ranked))
        .where("place <= still")
        .select(sale.columns)
    )


def merged_customer_estimate(sketches: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Distinct customers over several stores' (or periods') sketches, without the sales.

    ``sketches`` is the output of ``customer_sketches`` (or any table with a
    ``customer_sketch`` column); ``by`` groups the sketches to merge, and an
    empty ``by`` merges them all.
    """
    merged = sketches.groupBy(*(by or [])).agg(F.hll_union_agg("customer_sketch").alias("__sketch"))
    return merged.select(*(by or []), F.hll_sketch_estimate("__sketch").cast("bigint").alias("approx_customers"))
