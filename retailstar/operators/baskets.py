"""Market-basket mining: products bought together.

A transaction is one sale's set of distinct products in the fact. Frequent
sets are mined with Spark's parallel FP-growth, which splits the work by item
instead of listing every pair inside every basket.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.operators.star import fact_sale
from retailstar.session import scratch_path
from retailstar.sources.parquet import stored_layer
from retailstar.sources.tables import Tables


def transactions(tables: Tables) -> DataFrame:
    """One row per sale: ``items``, its distinct product keys.

    Callers cache the result: FP-growth reads it several times, and its
    frequent sets are computed from it lazily.
    """
    return fact_sale(tables).groupBy("sale_key").agg(F.collect_set("product_key").alias("items"))


def _mine(baskets: DataFrame, n: int, min_count: int, min_confidence: float = 0.0) -> FPGrowthModel:
    """Fit FP-growth on ``n`` transactions, keeping sets in at least ``min_count`` of them."""
    # FP-growth keeps sets with freq >= ceil(minSupport * n); aim half a
    # transaction below min_count so rounding cannot lose the boundary.
    support = max(min_count - 0.5, 0.5) / max(n, 1)
    fp = FPGrowth(itemsCol="items", minSupport=min(support, 1.0), minConfidence=min_confidence)
    return fp.fit(baskets)


def _min_count(share: float, n: int) -> int:
    return max(int(math.ceil(share * n - 1e-9)), 1)


def frequent_itemsets(tables: Tables, min_support: float = 0.002) -> DataFrame:
    """Every product set contained in at least ``min_support`` of the transactions."""
    baskets = transactions(tables).cache()
    n = baskets.count()
    model = _mine(baskets, n, _min_count(min_support, n))
    sets = model.freqItemsets.where(F.col("freq") >= F.lit(min_support * n))
    return sets.select(
        F.array_sort("items").alias("items"), F.size("items").alias("size"), F.col("freq").cast("bigint").alias("freq")
    )


def association_rules(tables: Tables, min_support: float = 0.002, min_confidence: float = 0.1) -> DataFrame:
    """Rules X → y over the frequent sets, with confidence, lift and support."""
    baskets = transactions(tables).cache()
    n = baskets.count()
    model = _mine(baskets, n, _min_count(min_support, n), min_confidence)
    frequent = model.freqItemsets.where(F.col("freq") >= F.lit(min_support * n)).select(
        F.array_sort("items").alias("__set")
    )
    rules = model.associationRules.where(F.col("confidence") >= F.lit(min_confidence)).select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "confidence",
        "lift",
        "support",
    )
    whole = F.array_sort(F.array_union("antecedent", F.array("consequent")))
    return rules.join(frequent, whole == frequent["__set"], "left_semi")


def product_pair_affinity(tables: Tables, min_sales: int = 20) -> DataFrame:
    """Product pairs bought together in at least ``min_sales`` sales, with lift.

    Baskets are stored once and paired within each, whose size is that of a
    receipt. Pairs are first counted after they are shuffled: few baskets of one
    task share a pair, so counting before that would keep nearly all in memory.
    """
    spark = tables["sale"].sparkSession
    baskets = stored_layer(transactions(tables).select(F.array_sort("items").alias("items")), scratch_path(spark, "baskets"))
    n = baskets.count()
    sales = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("sales"))
    sales = stored_layer(sales.where(F.col("sales") >= min_sales), scratch_path(spark, "product-sales"))
    pairs = (
        baskets.select("items", F.posexplode("items").alias("at", "product_a"))
        .select("product_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("product_b"))
        .repartition("product_a", "product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("pair_sales"))
        .where(F.col("pair_sales") >= min_sales)
    )
    a = sales.select(F.col("item").alias("product_a"), F.col("sales").alias("sales_a"))
    b = sales.select(F.col("item").alias("product_b"), F.col("sales").alias("sales_b"))
    lift = F.col("pair_sales") * F.lit(n) / (F.col("sales_a") * F.col("sales_b"))
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "pair_sales", "sales_a", "sales_b", lift.alias("lift")
    )
