"""How likely each customer is to buy again soon, learned from the whole sales history."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.amounts import line_amount
from retailstar.functions.calendar import utc_date
from retailstar.session import shared_folder
from retailstar.sources.tables import Tables

_FEATURES = ["recency", "frequency", "recent", "spend", "tenure"]


def purchase_days(tables: Tables) -> DataFrame:
    """Sales and spend per customer and UTC day; copies of a sale count once, NULL customers are left out.

    Lines are shuffled by sale before they are summed, so that a task holds the
    sales of its share of the shuffle and not those of a whole file.
    """
    prices = tables["product"].select(F.col("id").alias("product_key"), "sale_price")
    lines = tables["sale_item"]
    spend = (
        lines.join(prices, lines["id_product"] == prices["product_key"])
        .select("id_sale", line_amount("quantity", "sale_price").alias("amount"))
        .repartition("id_sale")
        .groupBy("id_sale").agg(F.sum("amount").alias("spend"))
    )
    sale = tables["sale"].where(F.col("id_customer").isNotNull()).dropDuplicates(["id"])
    return (
        sale.join(spend, sale["id"] == spend["id_sale"], "left")
        .groupBy(F.col("id_customer").alias("customer_key"), utc_date("sold_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("sales"), F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"))
    )


def _histories(days: DataFrame, last: dt.date, horizon: int) -> DataFrame:
    """What was known of each customer ``back`` horizons before ``last``, and whether they ``bought`` in the horizon after.

    One row per customer and whole number of horizons back, from their first
    sale on. Sales are first summed per horizon; then each sum stands for all
    dates up to the customer's next sale.
    """
    spans = days.groupBy("customer_key", F.floor(F.datediff(F.lit(last), "day") / horizon).cast("int").alias("span")).agg(
        F.sum("sales").alias("sales"), F.sum("spend").alias("spend"), F.min("day").alias("first"), F.max("day").alias("last"),
    )
    in_time = Window.partitionBy("customer_key").orderBy(F.desc("span"))
    known = spans.select(
        "customer_key", "span", F.col("sales").alias("recent"), "last",
        F.sum("sales").over(in_time).alias("frequency"), F.sum("spend").over(in_time).alias("spend"),
        F.min("first").over(in_time).alias("first"), F.lead("span", 1, -1).over(in_time).alias("next"),
    )
    age = lambda day: F.datediff(F.lit(last), day) - F.col("back") * horizon
    return known.withColumn("back", F.explode(F.sequence("span", F.col("next") + 1))).select(
        "customer_key", "back",
        F.log1p(age("last")).alias("recency"),
        F.log1p("frequency").alias("frequency"),
        F.log1p(F.when(F.col("back") == F.col("span"), F.col("recent")).otherwise(0)).alias("recent"),
        F.log1p(F.greatest("spend", F.lit(0.0))).alias("spend"),
        F.log1p(age("first")).alias("tenure"),
        (F.col("back") == F.col("next") + 1).cast("double").alias("bought"),
    )


def repurchase_probabilities(days: DataFrame, as_of: dt.date | None = None, horizon: int = 90) -> DataFrame:
    """The probability that each customer buys in the ``horizon`` days after ``as_of``: customer_key, probability.

    ``days`` comes from ``purchase_days``; ``as_of`` is its latest day unless
    given, and nothing after it is looked at. A logistic regression learns from
    what every customer did after each earlier date that is a whole number of
    horizons back. There must be at least one such date with a sale before it.
    """
    if as_of is not None:
        days = days.where(F.col("day") <= F.lit(as_of))
    shared_folder(days.sparkSession)
    days = days.checkpoint(eager=True)
    first, last = days.agg(F.min("day"), F.max("day")).first()
    if last is None:
        return days.select("customer_key", F.lit(0.0).alias("probability"))
    as_of = as_of or last
    if (as_of - first).days < horizon:
        raise ValueError(f"the history must be longer than {horizon} days")
    histories = _histories(days, as_of, horizon).checkpoint(eager=True)  # read by every pass of the fit
    scaler, regression = Pipeline(stages=[
        VectorAssembler(inputCols=_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(labelCol="bought", regParam=1e-3),
    ]).fit(histories.where("back > 0")).stages[1:]
    # Plain columns: a fitted model in the plan would take its Spark session along to the executors.
    margin = F.lit(float(regression.intercept))
    for name, mean, deviation, weight in zip(_FEATURES, scaler.mean, scaler.std, regression.coefficients):
        if deviation > 0:
            margin = margin + (F.col(name) - float(mean)) * float(weight / deviation)
    return histories.where("back = 0").select("customer_key", (1 / (1 + F.exp(-margin))).alias("probability"))
