"""Daily refreshes, repairs of landed copies and references over small made-up tables."""

import random
from collections import Counter

import pytest

from made_up import SCHEMAS, made_up_tables
from retailstar.operators.references import discover_references
from retailstar.plans import daily, layers
from retailstar.plans.copies import repair_landing
from retailstar.session import scratch_path
from retailstar.sources.csv import read_csv
from retailstar.sources.lake import CONSOLIDATION, LANDING, NORMALIZATION, Lake


def _frames(spark, tables):
    return {name: spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1) for name, rows in tables.items()}


def _rows(df):
    return Counter(map(tuple, df.collect()))


def _written(result):
    return {(row.layer, row.table_name) for row in result.collect() if row.rewritten}


def test_writes_only_what_changed(spark, monkeypatch):
    lake, tables = Lake(scratch_path(spark, "lake")), made_up_tables(random.Random(6))
    first = daily.refresh_changed(spark, _frames(spark, tables), lake)
    assert len(_written(first)) == first.count() == 25
    shuffled = {name: random.Random(1).sample(rows, len(rows)) for name, rows in tables.items()}
    assert not _written(daily.refresh_changed(spark, _frames(spark, shuffled), lake))

    # One more copy of a row is a change; a stop leaves tables that the next run writes again.
    tables["provider"].append(tables["provider"][0])
    consolidate = layers.consolidate
    monkeypatch.setattr(layers, "consolidate", lambda *_, **__: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        daily.refresh_changed(spark, _frames(spark, tables), lake)
    monkeypatch.setattr(layers, "consolidate", consolidate)
    assert _written(daily.refresh_changed(spark, _frames(spark, tables), lake)) == {(CONSOLIDATION, "dim_product")}
    again = daily.refresh_changed(spark, _frames(spark, tables), lake, variant="other rules")
    assert not {table for layer, table in _written(again) if layer == LANDING}

    clean = Lake(scratch_path(spark, "lake"))
    layers.land(_frames(spark, tables), clean)
    layers.refresh(spark, clean.root)
    for row in again.collect():
        if row.layer != LANDING:
            stored, expected = (_rows(spark.read.parquet(at.table(row.layer, row.table_name))) for at in (lake, clean))
            assert stored == expected and row.row_count == expected.total()
    assert {row.layer for row in again.collect()} == {LANDING, NORMALIZATION, CONSOLIDATION}


def test_repairs_a_landed_copy(spark):
    lake, draw = Lake(scratch_path(spark, "lake")), random.Random(8)
    kind = "id long, text string, n int"
    rows = [(i, draw.choice(["a;b", "", None, "é"]), i % 7) for i in range(-500, 9000)] + [(5, "a", 1)] * 3 + [(None, "none", 1)]
    copy = [row for row in rows if row[0] != 3] + [row for row in rows if row[0] == 5000]
    copy = [(i, None, None) if i == 7000 else (i, text, n) for i, text, n in copy]
    source = {"t": spark.createDataFrame(rows, kind), "new": spark.createDataFrame([(1, "x", 1)], kind), "same": spark.createDataFrame(rows[:50], kind)}
    layers.land({"t": spark.createDataFrame(copy, kind), "same": source["same"]}, lake, ["t", "same"])
    ranges = repair_landing(source, lake).collect()
    of_t = [r for r in ranges if r.table_name == "t"]
    assert sorted((r.table_name, r.first_key) for r in ranges) == [("new", 0), ("t", 0), ("t", 5000), ("t", 7000)]
    for r in of_t:
        within = lambda some: sum(row[0] is not None and r.first_key <= row[0] <= r.last_key for row in some)
        assert (r.source_rows, r.copy_rows) == (within(rows), within(copy)) and r.last_key - r.first_key < 20
    for name, table in source.items():
        assert _rows(read_csv(spark, lake.table(LANDING, name), schema=table.schema)) == _rows(table)
    assert repair_landing(source, lake).count() == 0


def test_discovers_references(spark):
    tables = {
        "parent": spark.createDataFrame([(i, "x") for i in [1, 2, 3, 3, None]], "id long, name string"),
        "child": spark.createDataFrame([(i % 3 + 1, 9 if i == 0 else 1, None) for i in range(10)] + [(None, None, None)], "a long, id long, empty long"),
        "texts": spark.createDataFrame([("1",)], "id string"),
    }
    got = sorted(map(tuple, discover_references(tables).collect()))
    assert got == [("child", "a", "parent", 10, 0, 3, 3), ("child", "id", "parent", 10, 1, 3, 1)]


def test_a_first_run_reads_its_source_once(spark, monkeypatch):
    tables, checked = made_up_tables(random.Random(7)), []
    tables["provider"] = []
    checksums = daily._checksums
    monkeypatch.setattr(daily, "_checksums", lambda source, names: checked.append(sorted(names)) or checksums(source, names))
    lake = Lake(scratch_path(spark, "lake"))
    assert len(_written(daily.refresh_changed(spark, _frames(spark, tables), lake))) == 25
    assert not _written(daily.refresh_changed(spark, _frames(spark, tables), lake))  # an empty table included
    assert checked == [[], sorted(tables)]
