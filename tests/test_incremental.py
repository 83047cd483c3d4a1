"""Incremental tables against full rebuilds, on the sf0.01 tables and small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from retailstar.operators import incremental
from retailstar.operators.star import dim_product, fact_sale
from retailstar.sources import committed
from retailstar.sources.tables import open_tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_append_equals_full_fact_and_reruns_add_nothing(spark, sf001, tmp_path):
    tables = open_tables(spark, sf001)
    path = str(tmp_path / "fact")
    sale = tables["sale"]
    assert incremental.append_new_sales(spark, path, tables.with_frames(sale=sale.where("id <= 5000"))) > 0
    # A stop after writing but before committing: the folder is written, never committed.
    stray = committed.new_data_dir(path)
    fact_sale(tables).write.parquet(stray)
    incremental.append_new_sales(spark, path, tables)
    assert incremental.append_new_sales(spark, path, tables) == 0
    assert _same(incremental.read_fact(spark, path), fact_sale(tables))


def test_upsert_equals_rebuild(spark, sf001, tmp_path):
    tables = open_tables(spark, sf001)
    product = tables["product"]
    batch = product.where(F.col("id").isin(1, 2, 3)).withColumn("name", F.concat("name", F.lit("!")))
    batch = batch.unionByName(product.where("id = 4").withColumn("id_supplier", F.lit(-1)))
    batch = batch.unionByName(product.where("id = 5").withColumn("id", F.lit(10_000_005)))
    path = str(tmp_path / "dim")
    incremental.store_dim_product(spark, path, tables)
    for _ in range(2):
        incremental.upsert_dim_product(spark, path, tables, batch)
    merged = product.join(batch.select("id"), "id", "left_anti").unionByName(batch)
    assert _same(incremental.read_dim_product(spark, path), dim_product(tables.with_frames(product=merged)))


def test_snapshot_diff(spark):
    # Made-up snapshots: changed name, NULL to value, removed id, new id, unchanged id.
    schema = "id bigint, name string, price double"
    old = spark.createDataFrame([(1, "a", 1.0), (2, "b", None), (3, "c", 3.0), (4, "d", 4.0)], schema)
    new = spark.createDataFrame([(1, "A", 1.0), (2, "b", 2.0), (4, "d", 4.0), (5, "e", 5.0)], schema)
    got = dict(incremental.snapshot_diff(old, new).collect())
    assert got == {1: "update", 2: "update", 3: "delete", 5: "insert"}


def test_price_history(spark, tmp_path):
    schema = "id bigint, name string, cost_price double, sale_price double"
    days = [dt.date(2026, 1, d) for d in (1, 2, 3, 4)]
    snaps = [
        [(1, "a", 1.0, 2.0), (2, "b", None, 3.0), (3, "c", 1.0, 1.0)],
        [(1, "a", 1.0, 2.0), (2, "b", 1.0, 3.0)],
        [(1, "a", 1.5, 2.0), (2, "b", 1.0, 3.0), (3, "c", 1.0, 1.0)],
        [(1, "a", 1.5, 2.0), (2, "b", 1.0, 3.0), (3, "c", 1.0, 1.0)],
    ]
    path = str(tmp_path / "history")
    for day, rows in zip(days, snaps):
        incremental.apply_price_snapshot(spark, path, spark.createDataFrame(rows, schema), day)
    got = [tuple(r) for r in incremental.read_history(spark, path).collect()]
    d1, d2, d3, _ = days
    assert len(got) == 6
    expected = {
        (1, d1): (d3, False), (1, d3): (None, True), (2, d1): (d2, False),
        (2, d2): (None, True), (3, d1): (d2, False), (3, d3): (None, True),
    }
    assert {(r[0], r[3]): (r[4], r[5]) for r in got} == expected


def test_price_history_reruns_change_nothing(spark, tmp_path, monkeypatch):
    from retailstar.sources import committed

    schema = "id bigint, name string, cost_price double, sale_price double"
    day1, day2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    first = spark.createDataFrame([(1, "a", 1.0, 2.0), (2, "b", 1.0, 3.0)], schema)
    second = spark.createDataFrame([(1, "a", 1.5, 2.0)], schema)

    def history(path):
        return sorted(map(tuple, incremental.read_history(spark, path).collect()), key=repr)

    clean = str(tmp_path / "clean")
    incremental.apply_price_snapshot(spark, clean, first, day1)
    incremental.apply_price_snapshot(spark, clean, second, day2)
    want = history(clean)
    assert want == sorted([
        (1, 1.0, 2.0, day1, day2, False), (1, 1.5, 2.0, day2, None, True), (2, 1.0, 3.0, day1, day2, False),
    ], key=repr)
    incremental.apply_price_snapshot(spark, clean, second, day2)
    assert history(clean) == want

    # A stop after the closing rows were committed, before the open rows were.
    stopped = str(tmp_path / "stopped")
    incremental.apply_price_snapshot(spark, stopped, first, day1)
    real_commit = committed.commit

    def stop_on_open_part(spark_, path, data_dir, replaces, high_water=None):
        if path.endswith("/current") and high_water == (day2 - dt.date(1970, 1, 1)).days:
            raise RuntimeError("stopped")
        return real_commit(spark_, path, data_dir, replaces, high_water)

    monkeypatch.setattr(committed, "commit", stop_on_open_part)
    try:
        incremental.apply_price_snapshot(spark, stopped, second, day2)
    except RuntimeError:
        pass
    monkeypatch.setattr(committed, "commit", real_commit)
    incremental.apply_price_snapshot(spark, stopped, second, day2)
    assert history(stopped) == want
