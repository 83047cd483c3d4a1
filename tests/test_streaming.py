"""Streaming jobs, fed sale lines in two arrivals with restarts, end equal to batch results."""

import datetime as dt

from pyspark.sql import functions as F

from retailstar.operators.reports import customer_lifetime_spend
from retailstar.operators.star import fact_sale
from retailstar.sources import committed
from retailstar.sources.tables import Tables, open_tables
from retailstar.streaming import sales


def _feed(spark, tables, tmp_path, start, read):
    lines = tables["sale_item"]
    half = F.pmod(F.xxhash64(*lines.columns), F.lit(2))
    source, target, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for part in (0, 1):
        lines.where(half == part).repartition(3).write.parquet(f"{source}/arrival={part}")
        start(sales.read_lines(spark, f"{source}/*", files_per_batch=2), tables, target, ckpt).awaitTermination()
        start(sales.read_lines(spark, f"{source}/*", files_per_batch=2), tables, target, ckpt).awaitTermination()
    return read(spark, target)


def test_streaming_fact_equals_batch_fact(spark, sf001, tmp_path):
    tables = open_tables(spark, sf001)
    got = _feed(spark, tables, tmp_path, sales.start_fact_sale, sales.read_facts)
    want = fact_sale(tables)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_streaming_customer_spend_equals_batch(spark, sf001, tmp_path):
    tables = open_tables(spark, sf001)
    got = _feed(spark, tables, tmp_path, sales.start_customer_spend, sales.read_customer_spend)
    want = customer_lifetime_spend(tables).select("customer_key", "sales", "lines", "revenue")
    joined = got.alias("g").join(want.alias("w"), "customer_key", "full_outer")
    bad = joined.where(
        ~(F.col("g.sales").eqNullSafe(F.col("w.sales")) & F.col("g.lines").eqNullSafe(F.col("w.lines"))
          & (F.coalesce(F.abs(F.col("g.revenue") - F.col("w.revenue")), F.lit(0.0)) < 1e-6))
    )
    assert bad.count() == 0


def test_streaming_hourly_revenue_equals_batch(spark, sf001, tmp_path):
    from retailstar.functions.calendar import utc_hour_start

    tables = open_tables(spark, sf001)
    got = _feed(spark, tables, tmp_path, sales.start_hourly_revenue, sales.read_hourly_revenue)
    fact = fact_sale(tables, extra_sale_columns=("sold_at",)).where(F.col("branch_key").isNotNull())
    want = fact.groupBy("branch_key", utc_hour_start("sold_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount_sale_price").alias("revenue")
    )
    joined = got.alias("g").join(want.alias("w"), ["branch_key", "hour_start"], "full_outer")
    bad = joined.where(
        ~(F.col("g.lines").eqNullSafe(F.col("w.lines"))
          & (F.coalesce(F.abs(F.col("g.revenue") - F.col("w.revenue")), F.lit(0.0)) < 1e-6))
    )
    assert bad.count() == 0


def test_processing_time_trigger_keeps_running(spark, sf001, tmp_path):
    tables = open_tables(spark, sf001)
    source = str(tmp_path / "src")
    tables["sale_item"].write.parquet(f"{source}/arrival=0")
    query = sales.start_fact_sale(
        sales.read_lines(spark, f"{source}/*"), tables, str(tmp_path / "out"), str(tmp_path / "ckpt"),
        trigger={"processingTime": "1 second"},
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert sales.read_facts(spark, str(tmp_path / "out")).count() == fact_sale(tables).count()


def test_lines_wait_for_their_sale_and_product(spark, tmp_path):
    """Lines arrive before their sale or product: all are counted once these are there."""
    root, source = tmp_path / "tables", str(tmp_path / "src")

    def add(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(root / f"{name}.parquet"))

    def arrive(*lines):
        spark.createDataFrame(lines, sales.SALE_ITEM_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        for name, start in starts.items():
            start(sales.read_lines(spark, source), tables, str(tmp_path / name), str(tmp_path / f"{name}-ckpt")).awaitTermination()

    def sale(key):
        return (key, 7, 3, 4, dt.datetime(2026, 1, 1, 10))

    sale_schema = "id bigint, id_customer bigint, id_branch bigint, id_employee bigint, sold_at timestamp"
    product_schema = "id bigint, cost_price double, sale_price double"
    starts = {"fact": sales.start_fact_sale, "hours": sales.start_hourly_revenue, "spend": sales.start_customer_spend}
    tables = open_tables(spark, str(root))
    add("sale", [sale(1)], sale_schema)
    add("product", [(10, 1.0, 2.0)], product_schema)
    arrive((1, 10, 1), (2, 10, 5), (1, 11, 1))
    assert sales.read_facts(spark, str(tmp_path / "fact")).count() == 1
    add("sale", [sale(2)], sale_schema)
    add("product", [(11, 1.0, 3.0)], product_schema)
    arrive((2, 11, 2), (99, 10, 1))
    got = {(r.sale_key, r.product_key, r.amount_sale_price) for r in sales.read_facts(spark, str(tmp_path / "fact")).collect()}
    assert got == {(1, 10, 2.0), (2, 10, 10.0), (1, 11, 3.0), (2, 11, 6.0)}
    (hour,) = sales.read_hourly_revenue(spark, str(tmp_path / "hours")).collect()
    assert (hour.branch_key, hour.lines, hour.revenue) == (3, 4, 21.0)
    assert [tuple(r) for r in sales.read_customer_spend(spark, str(tmp_path / "spend")).collect()] == [(7, 2, 4, 21.0)]


def test_reading_a_committed_table_leaves_its_log_as_it_is(spark, tmp_path):
    path = tmp_path / "table"
    assert committed.read_committed(spark, str(path), "id bigint").count() == 0 and not path.exists()
    committed.write_committed(spark.range(3), str(path), replaces=False)
    before = sorted(path.rglob("*"))
    assert committed.read_committed(spark, str(path), "id bigint").count() == 3
    assert sorted(path.rglob("*")) == before


def _counted(df, column):
    """``df`` with a counter of the rows that are read from it."""
    rows = df.sparkSession.sparkContext.accumulator(0)

    def passed(value):
        rows.add(1)
        return value

    return df.withColumn(column, F.udf(passed, "bigint").asNondeterministic()(column)), rows


def test_the_lines_of_a_batch_are_read_once(spark, sf001, tmp_path):
    tables = open_tables(spark, sf001)
    lines, read = _counted(tables["sale_item"].limit(500), "id_sale")
    assert sales._arrived(lines, 0, tables, str(tmp_path / "waiting")).count() == 500
    assert read.value == 500


def test_customer_spend_joins_a_batch_with_its_sales_once(spark, sf001, tmp_path):
    tables = open_tables(spark, sf001)
    sale, read = _counted(tables["sale"], "id")
    tables["sale_item"].limit(500).write.parquet(str(tmp_path / "src"))
    stream = sales.read_lines(spark, str(tmp_path / "src"))
    sales.start_customer_spend(stream, tables.with_frames(sale=sale), str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    assert read.value <= 2 * tables["sale"].count()  # once more to find the lines that wait


def test_fact_stream_reads_the_sales_once_a_batch(spark, sf001, tmp_path):
    tables = open_tables(spark, sf001)
    sale, read = _counted(tables["sale"], "id")
    tables["sale_item"].limit(500).write.parquet(str(tmp_path / "src"))
    stream = sales.read_lines(spark, str(tmp_path / "src"))
    sales.start_fact_sale(stream, tables.with_frames(sale=sale), str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    assert 0 < read.value <= tables["sale"].count()


def test_repeated_sales_and_products_repeat_facts_but_not_waiting_lines(spark, tmp_path):
    target, source = str(tmp_path / "out"), str(tmp_path / "src")
    at = dt.datetime(2026, 1, 1, 10)
    sale = spark.createDataFrame([(1, 7, 3, 4, at)] * 2, "id bigint, id_customer bigint, id_branch bigint, id_employee bigint, sold_at timestamp")
    product = spark.createDataFrame([(10, 1.0, 2.0)] * 3, "id bigint, cost_price double, sale_price double")
    tables = Tables(spark, frames={"sale": sale, "product": product})

    def arrive(*lines):
        spark.createDataFrame(lines, sales.SALE_ITEM_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        sales.start_fact_sale(sales.read_lines(spark, source), tables, target, str(tmp_path / "ckpt")).awaitTermination()
        waiting = committed.read_committed(spark, f"{target}/waiting", sales.SALE_ITEM_SCHEMA).collect()
        return sales.read_facts(spark, target).count(), sorted(tuple(r) for r in waiting)

    late = [(1, 11, 5), (2, 10, 5), (2, 11, 5), (2, 11, 5)]
    assert arrive(*late, (None, 10, 1), (1, None, 1)) == (0, late)
    assert arrive((1, 10, 1)) == (6, late)
