"""Running totals and positions over a global order, computed in parallel.

A window with an ORDER BY but no PARTITION BY runs in a single task. Instead,
rows are range-partitioned on the order, checkpointed so the partition each row
landed in is fixed even if a task is retried, and then:

1. each range partition is summarized (row count, sums, maxima);
2. the summaries, one row per partition, give each partition its offset;
3. a window *within* each partition adds the local running value to the offset.

The partition summaries hold one row per partition, so broadcasting them is
bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "__range_part"


def _nullable_add(a: Column, b: Column) -> Column:
    """a + b where NULL means 'nothing yet' on either side."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def global_running(
    df: DataFrame,
    order: Sequence[Column],
    aggregates: Mapping[str, tuple[str, Column]] | None = None,
    position: str | None = None,
    inclusive: bool = True,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add running aggregates (and optionally a 1-based position) in ``order``.

    ``aggregates`` maps an output name to (``"sum"`` or ``"max"``, column). With
    ``inclusive`` the current row counts; otherwise only rows before it. NULL
    inputs are skipped, and a running value is NULL while no non-NULL input has
    been seen. Rows that tie on the whole order get an arbitrary but fixed
    order, so give a unique order when positions must be repeatable. Rows that
    tie also share a range partition, so the order should be (nearly) unique:
    every caller here orders distinct keys or ids.
    """
    aggregates = dict(aggregates or {})
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    inputs = {f"__in_{name}": col for name, (_, col) in aggregates.items()}
    staged = (
        df.select("*", *[c.alias(k) for k, c in inputs.items()])
        .repartitionByRange(n, *order)
        .withColumn(_PART, F.spark_partition_id())
    )
    # Fix each row's partition: a recomputed range shuffle could place rows differently.
    from retailstar.session import shared_folder

    shared_folder(spark)
    staged = staged.checkpoint(eager=True)

    summary_aggs = [F.count(F.lit(1)).alias("__rows")]
    for name, (kind, _) in aggregates.items():
        fn = F.sum if kind == "sum" else F.max
        summary_aggs.append(fn(F.col(f"__in_{name}")).alias(f"__tot_{name}"))
    totals = staged.groupBy(_PART).agg(*summary_aggs)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__row_offset")]
    for name, (kind, _) in aggregates.items():
        fn = F.sum if kind == "sum" else F.max
        offset_cols.append(fn(F.col(f"__tot_{name}")).over(before).alias(f"__off_{name}"))
    offsets = F.broadcast(totals.select(_PART, *offset_cols))

    local = Window.partitionBy(_PART).orderBy(*order)
    frame = local.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    out = staged.join(offsets, _PART)
    if position:
        out = out.withColumn(position, F.row_number().over(local) + F.col("__row_offset"))
    for name, (kind, _) in aggregates.items():
        src, off = F.col(f"__in_{name}"), F.col(f"__off_{name}")
        if kind == "sum":
            val = _nullable_add(F.sum(src).over(frame), off)
        else:
            val = F.greatest(F.max(src).over(frame), off)
        out = out.withColumn(name, val)
    drop = [_PART, "__row_offset", *inputs, *[f"__off_{k}" for k in aggregates]]
    return out.drop(*drop)
