"""Erasing customers from a small lake of made-up tables."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from made_up import SCHEMAS, made_up_tables
from retailstar.plans import erasure, layers
from retailstar.session import scratch_path
from retailstar.sources.lake import Lake


@pytest.fixture
def lake(spark):
    lake = Lake(scratch_path(spark, "lake"))
    tables = made_up_tables(random.Random(4))
    # Names that can be searched for in all files.
    tables["shopper"] = [(row[0], f"customer-{row[0]}!", *row[2:]) for row in tables["shopper"]]
    layers.land({name: spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1) for name, rows in tables.items()}, lake)
    layers.refresh(spark, lake.root)
    return lake


def _all(spark, lake):
    return {place: Counter(map(tuple, erasure._read(spark, lake, place).collect())) for place in erasure.PLACES}


def _without(spark, lake, place, rows, ids):
    at = erasure._read(spark, lake, place).columns.index(place.column)
    named = lambda row: row[at] is not None and int(row[at]) in ids
    kept, out = Counter(), 0
    for row, n in rows.items():
        out += n if named(row) else 0
        if not named(row):
            kept[row] += n
        elif not place.own:
            kept[(*row[:at], None, *row[at + 1:])] += n
    return kept, out


@pytest.mark.parametrize("stop", [None, "_put_in_place", "_empty"])
def test_erases_customers_and_nothing_else(spark, lake, monkeypatch, stop):
    ids, before = {3, 7, 11, 999}, _all(spark, lake)
    customers = spark.createDataFrame([(i,) for i in [*ids, 3, None]], "id int")
    if stop:
        step = getattr(erasure, stop)
        monkeypatch.setattr(erasure, stop, lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erasure.erase_customers(spark, lake, customers)
        monkeypatch.setattr(erasure, stop, step)
    got = {(r.layer, r.table_name): tuple(r)[2:] for r in erasure.erase_customers(spark, lake, customers).collect()}
    after = _all(spark, lake)
    for place, rows in before.items():
        kept, erased = _without(spark, lake, place, rows, ids)
        assert after[place] == kept
        if stop != "_empty" or place != erasure.PLACES[0]:  # that table was done before the stop
            assert got[place.layer, place.table] == (rows.total(), kept.total(), erased)
    assert all(r.rows_erased == 0 for r in erasure.erase_customers(spark, lake, customers).collect())

    for file in Path(lake.root.removeprefix("file:")).rglob("*"):
        if file.suffix == ".parquet":
            content = str(pq.ParquetFile(file).read().to_pylist())
        else:
            content = file.read_text("utf-8", "replace") if file.suffix == ".csv" and file.is_file() else ""
        assert not any(f"customer-{i}!" in content for i in ids)


def test_few_customers_are_found_without_shuffling_all_sales(spark, lake, monkeypatch):
    plans, marked = [], erasure._marked

    def planned(*args):
        found = marked(*args)
        plans.append(found._jdf.queryExecution().sparkPlan().toString())
        return found

    monkeypatch.setattr(erasure, "_marked", planned)
    erasure.erase_customers(spark, lake, spark.createDataFrame([(3,), (7,)], "id int"))
    assert len(plans) == len(erasure.PLACES) and all("BroadcastHashJoin" in plan for plan in plans)


def test_a_table_is_read_once_to_count_and_erase(spark, lake, monkeypatch):
    """Rows read of the sales: a few to find a customer, then all of them once."""
    place, reads = erasure.PLACES[-1], spark.sparkContext.accumulator(0)
    columns = spark.read.parquet(lake.table(place.layer, place.table)).columns
    fact = spark.range(0, 2000, 1, 20).select(*[(F.col("id") % 5 + 1).alias(c) for c in columns])

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(erasure, "_read", lambda *_: fact.mapInArrow(counted, fact.schema))
    assert erasure._erase(spark, lake, place, spark.range(3, 4)) == (2000, 400)
    assert reads.value < 2 * 2000
