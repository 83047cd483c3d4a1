"""Customer behaviour: purchase gaps and RFM scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.calendar import utc_date
from retailstar.functions.text import casefold, match_name
from retailstar.operators.ordered import global_running
from retailstar.operators.reports import fact_with_time
from retailstar.session import shared_folder
from retailstar.sources.tables import Tables

_MICROS = 1_000_000


def customer_purchase_gaps(tables: Tables) -> DataFrame:
    """Per customer with two or more sales: the longest and the mean gap between purchases.

    Exact copies of a sale count once. The mean gap is (last − first) / (n − 1).
    The longest gap is found without putting a customer's whole history in one
    task: gaps inside one UTC day come from a window per (customer, day), and
    gaps across days from one summary row per (customer, day), so a counter
    account with a large share of all sales is spread over its days.
    """
    sales = (
        tables["sale"]
        .where(F.col("id_customer").isNotNull())
        .select("id", F.col("id_customer").alias("customer_key"), "sold_at")
        .dropDuplicates(["id"])
        .withColumn("__t", F.unix_micros("sold_at"))
        .withColumn("__day", utc_date("sold_at"))
    )
    in_day = Window.partitionBy("customer_key", "__day").orderBy("__t", "id")
    days = (
        sales.withColumn("__gap", F.col("__t") - F.lag("__t").over(in_day))
        .groupBy("customer_key", "__day")
        .agg(
            F.min("__t").alias("__first"),
            F.max("__t").alias("__last"),
            F.count(F.lit(1)).alias("__n"),
            F.max("__gap").alias("__inner"),
        )
    )
    by_day = Window.partitionBy("customer_key").orderBy("__day")
    out = (
        days.withColumn("__cross", F.col("__first") - F.lag("__last").over(by_day))
        .groupBy("customer_key")
        .agg(
            F.greatest(F.max("__inner"), F.max("__cross")).alias("__longest"),
            F.sum("__n").alias("sales"),
            F.min("__first").alias("__t0"),
            F.max("__last").alias("__t1"),
        )
        .where(F.col("sales") >= 2)
    )
    return out.select(
        "customer_key",
        F.col("sales").cast("bigint").alias("sales"),
        F.floor(F.col("__longest") / F.lit(_MICROS)).cast("bigint").alias("max_gap_seconds"),
        ((F.col("__t1") - F.col("__t0")) / F.lit(float(_MICROS)) / (F.col("sales") - 1)).alias("avg_gap_seconds"),
    )


def _worse_count(values: DataFrame, column: str, worse_is_larger: bool) -> DataFrame:
    """For each distinct value, how many customers have a strictly worse one.

    Values are first counted per distinct value; a parallel running sum over
    the value order then gives, for each value, the customers before it.
    """
    counts = values.groupBy(column).agg(F.count(F.lit(1)).alias("__c"))
    order: Column = F.col(column).desc() if worse_is_larger else F.col(column).asc()
    running = global_running(counts, [order], {"__w": ("sum", F.col("__c"))}, inclusive=False)
    return running.select(column, F.coalesce(F.col("__w"), F.lit(0)).alias(f"__w_{column}"))


def customer_rfm_scores(tables: Tables) -> DataFrame:
    """Score customers 1 to 5 on recency, frequency and monetary value.

    A score is 1 + floor(5·w/n), where w counts customers with a strictly
    worse value and n all customers.
    """
    fact = fact_with_time(tables).where(F.col("customer_key").isNotNull())
    per_customer = fact.groupBy("customer_key").agg(
        F.max(utc_date("sold_at")).alias("__last"),
        F.countDistinct("sale_key").alias("frequency"),
        F.coalesce(F.sum("amount_sale_price"), F.lit(0.0)).alias("monetary"),
    )
    # Sums of doubles depend on the order they are added in; materialize the
    # per-customer values once so every branch below sees the same ones (and
    # the fact is read once).
    shared_folder(tables.spark)
    per_customer = per_customer.checkpoint(eager=True)
    latest = per_customer.agg(F.max("__last")).scalar()
    n = per_customer.agg(F.count(F.lit(1))).scalar()
    base = per_customer.select(
        "customer_key",
        F.datediff(latest, F.col("__last")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )
    out = base
    for column, worse_is_larger in (("recency_days", True), ("frequency", False), ("monetary", False)):
        out = out.join(_worse_count(base, column, worse_is_larger), column)

    def score(column: str) -> Column:
        return (F.lit(1) + F.floor(F.lit(5) * F.col(f"__w_{column}") / n)).cast("int")

    return out.select(
        "customer_key",
        "recency_days",
        "frequency",
        "monetary",
        score("recency_days").alias("r_score"),
        score("frequency").alias("f_score"),
        score("monetary").alias("m_score"),
    )


def match_keys(shopper: DataFrame) -> DataFrame:
    """Distinct (id, match_name, match_email); records with a NULL name or email are left out."""
    return (
        shopper.where(F.col("name").isNotNull() & F.col("email").isNotNull())
        .select("id", match_name("name").alias("match_name"), casefold("email").alias("match_email"))
        .distinct()
    )


def shopper_duplicate_candidates(tables: Tables) -> DataFrame:
    """Pairs of customer ids that share a normalized name and a case-folded email.

    Records with a NULL name or email are left out; repeated rows of one id
    count once. The records are first reduced to distinct (id, key) pairs,
    then joined on the key, keeping id_a < id_b.
    """
    keyed = match_keys(tables["shopper"])
    a = keyed.select(F.col("id").alias("id_a"), "match_name", F.col("match_email").alias("__email"))
    b = keyed.select(F.col("id").alias("id_b"), F.col("match_name").alias("__name_b"), F.col("match_email").alias("__email_b"))
    pairs = a.join(
        b,
        (a["match_name"] == b["__name_b"]) & (a["__email"] == b["__email_b"]) & (a["id_a"] < b["id_b"]),
    )
    return pairs.select("id_a", "id_b", "match_name")
