"""The fact under a stream of corrections equals the fact of the sales that hold, after every batch."""

import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from made_up import SCHEMAS, made_up_tables
from retailstar.operators.star import fact_sale
from retailstar.sources.tables import Tables
from retailstar.streaming import corrections


def _same(got, want):
    assert got.columns == want.columns
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def _holding(changes):
    """The sales that aren't void, each as its highest change gives it."""
    last = {}
    for row in changes:
        if row[0] is not None and (row[0] not in last or row[1] > last[row[0]][1]):
            last[row[0]] = row
    return [(i, customer, branch, employee) for i, _, void, customer, branch, employee in last.values() if not void]


@pytest.fixture
def tables(spark):
    rows = made_up_tables(random.Random(5))
    return Tables(spark, frames={name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in ("sale_item", "product")})


def _arrive(spark, tables, tmp_path, monkeypatch, batches):
    """Send made-up changes batch by batch and compare the stored fact after each."""
    monkeypatch.setattr(corrections, "PART_SALES", 8)
    source, target, checkpoint = (str(tmp_path / name) for name in ("source", "target", "checkpoint"))
    seen = []
    for number, batch in enumerate(batches):
        spark.createDataFrame(batch, corrections.CHANGE_SCHEMA).coalesce(1).write.parquet(f"{source}/batch={number}")
        stream = corrections.read_changes(spark, f"{source}/*")
        corrections.start_corrected_fact(stream, tables, target, checkpoint).awaitTermination()
        seen += batch
        held = spark.createDataFrame(_holding(seen), "id long, id_customer long, id_branch long, id_employee long")
        _same(corrections.read_corrected_fact(spark, target), fact_sale(tables.with_frames(sale=held)))
    return target


def test_sales_are_corrected_voided_and_restored(spark, tables, tmp_path, monkeypatch):
    first = [(i, 1, False, i, None, 1) for i in range(20)] + [(None, 1, False, 1, 1, 1)]
    whole_part = [(i, 2, True, None, None, None) for i in range(8)]
    later = [(3, 3, False, 7, 7, 7), (12, 2, None, 5, 5, 5)]
    _arrive(spark, tables, tmp_path, monkeypatch, [first, whole_part, later, first])


def test_order_and_repetition_of_changes_do_not_matter(spark, tables, tmp_path, monkeypatch):
    draw = random.Random(8)
    log = [(i, n, n == 3, i, draw.choice([None, n]), n) for i in range(40) for n in range(1, draw.randint(2, 5))] * 2
    draw.shuffle(log)
    _arrive(spark, tables, tmp_path, monkeypatch, [log[:60], log[60:70], log[70:]])


def test_a_batch_stopped_before_its_commit_is_applied_once(spark, tables, tmp_path, monkeypatch):
    changes = [(i, 1, False, i, 1, 1) for i in range(40)]
    target = _arrive(spark, tables, tmp_path, monkeypatch, [changes])
    before = corrections.read_corrected_fact(spark, target)
    batch = spark.createDataFrame([(i, 2, i % 2 == 0, i, 2, 2) for i in range(40)], corrections.CHANGE_SCHEMA)
    with monkeypatch.context() as stop:
        stop.setattr(corrections, "write_committed", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            corrections._apply(batch, 1, tables, target)
    _same(corrections.read_corrected_fact(spark, target), before)
    corrections._apply(batch, 1, tables, target)
    held = batch.where("NOT is_void").select("id", "id_customer", "id_branch", "id_employee")
    _same(corrections.read_corrected_fact(spark, target), fact_sale(tables.with_frames(sale=held)))
    assert corrections.read_corrected_fact(spark, target).where(F.col("branch_key") == 1).isEmpty()


def test_amounts_are_not_shuffled_to_gather_the_parts(spark, tmp_path, monkeypatch):
    written = []
    write = corrections.write_layer
    monkeypatch.setattr(corrections, "write_layer", lambda df, *args, **how: (written.append(df), write(df, *args, **how)))
    names = ("customer_key", "branch_key", "employee_key", "product_key")
    fact = spark.range(5).selectExpr(
        "id AS sale_key", *[f"id AS {name}" for name in names], "cast(id AS int) AS quantity",
        "0.1D AS cost_price", "id / 3 AS sale_price",
    ).selectExpr("*", "quantity * cost_price AS amount_cost_price", "quantity * sale_price AS amount_sale_price")
    parts = [Row(table_name=name, part=part, folder=folder) for name, part, folder in corrections._write_parts(fact, "fact", str(tmp_path))]
    _same(corrections._read_parts(spark, "fact", parts), fact)
    shuffled = written[0]._jdf.queryExecution().optimizedPlan().toString().split("RebalancePartitions")[1]
    assert "amount_" not in shuffled


def test_changes_are_stored_once_in_a_batch(spark, tables, tmp_path, monkeypatch):
    stored = []
    store = corrections.stored_layer
    monkeypatch.setattr(corrections, "stored_layer", lambda df, path: (stored.append(path), store(df, path))[1])
    _arrive(spark, tables, tmp_path, monkeypatch, [[(1, 1, False, 1, 1, 1)], [(1, 2, False, 2, 2, 2)]])
    assert len(stored) == 2
