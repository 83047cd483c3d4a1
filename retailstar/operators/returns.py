"""Matches returned goods to the sales they were bought in."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MATCHES = "return_sale_key long, product_key long, purchase_sale_key long, units long"
_SCHEMA = pa.schema([(name, pa.int64()) for name in ("return_sale_key", "product_key", "purchase_sale_key", "units")])


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the returns of each customer and product, in order of time, from the latest purchases left."""
    current, left = None, []
    for batch in batches:
        matches = []
        for customer, product, sale, bought, returned in zip(*(column.to_pylist() for column in batch.columns)):
            if (customer, product) != current:
                current, left = (customer, product), []
            while returned and left:
                purchase, units = left.pop()
                taken = min(units, returned)
                returned -= taken
                matches.append((sale, product, purchase, taken))
                if units > taken:
                    left.append((purchase, units - taken))
            if returned:
                matches.append((sale, product, None, returned))
            if bought:
                left.append((sale, bought))
        yield pa.RecordBatch.from_pylist([dict(zip(_SCHEMA.names, match)) for match in matches], _SCHEMA)


def match_returns(sale: DataFrame, lines: DataFrame) -> DataFrame:
    """Which sale each returned unit was bought in: return_sale_key, product_key, purchase_sale_key, units.

    A return is a line with a negative quantity. It is matched to what the same
    customer bought of that product in earlier sales and has not returned yet,
    the latest first. Units without such a purchase, or without a customer, have
    a NULL purchase_sale_key. Copies of a sale count once, repeated lines each
    time; lines without their sale or a quantity are left out.

    Only products that a customer has returned are put in order. They stream
    through the tasks, which hold no more than one customer's open purchases of
    one product.
    """
    quantity = F.col("quantity").cast("long")
    units = lines.groupBy("id_sale", F.col("id_product").alias("product")).agg(
        F.coalesce(F.sum(F.when(quantity > 0, quantity)), F.lit(0)).alias("bought"),
        F.coalesce(-F.sum(F.when(quantity < 0, quantity)), F.lit(0)).alias("returned"),
    ).where("bought > 0 OR returned > 0")
    sales = sale.select("id", "id_customer", "sold_at").dropDuplicates(["id"])
    moved = units.join(sales, units["id_sale"] == sales["id"])
    unknown = moved.where("id_customer IS NULL AND returned > 0").select(
        F.col("id").alias("return_sale_key"), F.col("product").alias("product_key"),
        F.lit(None).cast("long").alias("purchase_sale_key"), F.col("returned").alias("units"),
    )
    known = moved.where("id_customer IS NOT NULL")
    with_returns = known.where("returned > 0").select(F.col("id_customer").alias("by"), F.col("product").alias("of")).distinct()
    matched = (
        known.join(with_returns, (F.col("id_customer") == F.col("by")) & F.col("product").eqNullSafe(F.col("of")), "left_semi")
        .repartition("id_customer", "product").sortWithinPartitions("id_customer", "product", "sold_at", "id")
        .select("id_customer", "product", "id", "bought", "returned")
        .mapInArrow(_match, _MATCHES)
    )
    return matched.groupBy("return_sale_key", "product_key", "purchase_sale_key").agg(F.sum("units").alias("units")).unionByName(unknown)
