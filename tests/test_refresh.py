"""Star refreshes over small random tables, against stars built anew."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retailstar.operators.changes import repeated, row_changes
from retailstar.operators.star import STAR_TABLES, star_builders
from retailstar.plans import refresh
from retailstar.plans.layers import normalize_tables
from retailstar.session import scratch_path
from retailstar.sources.lake import NORMALIZATION, Lake
from retailstar.sources.tables import CODE_SETS, Tables

from made_up import SCHEMAS, made_up_tables


def _rows(df):
    return Counter(map(tuple, df.collect()))


def _snapshot(spark, tables):
    lake = Lake(scratch_path(spark, "snapshot"))
    normalize_tables({name: spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1) for name, rows in tables.items()}, lake)
    return lake.layer(NORMALIZATION)


def test_a_refreshed_star_equals_a_new_one(spark, monkeypatch):
    monkeypatch.setattr(refresh, "PART_KEYS", 15)
    draw = random.Random(2)
    before = made_up_tables(draw)
    after = {name: [row for row in rows if draw.random() < 0.7] + made_up_tables(draw)[name][:5] for name, rows in before.items()}
    after["sale"] = [row for row in after["sale"] if not 15 <= row[0] < 30]  # leaves parts without rows
    first, second = _snapshot(spark, before), _snapshot(spark, after)
    star = scratch_path(spark, "star")
    refresh.build_star(spark, star, first)
    old, new = (
        {n: _rows(build(Tables(spark, s, pattern="{root}/{name}"))) for n, build in star_builders(None).items()} for s in (first, second)
    )

    put_in_place = refresh._put_in_place
    monkeypatch.setattr(refresh, "_put_in_place", lambda *_: 1 / 0)  # a stop after the changes were logged
    with pytest.raises(ZeroDivisionError):
        refresh.update_star(spark, star, second)
    monkeypatch.setattr(refresh, "_put_in_place", put_in_place)
    counts = {r.table_name: tuple(r)[1:] for r in refresh.update_star(spark, star, second).collect()}
    assert counts == {n: (new[n].total(), 0, 0) for n in STAR_TABLES}
    assert {n: _rows(refresh.read_star_table(spark, star, n)) for n in STAR_TABLES} == new
    counts = {r.table_name: tuple(r)[1:] for r in refresh.update_star(spark, star, first).collect()}
    assert counts == {n: (old[n].total(), (old[n] - new[n]).total(), (new[n] - old[n]).total()) for n in STAR_TABLES}
    assert {n: _rows(refresh.read_star_table(spark, star, n)) for n in STAR_TABLES} == old


def test_row_changes_count_copies_and_nulls(spark):
    kind = "id long, a int, b int"
    old = [(1, 1, None), (1, 1, None), (2, None, 1), (3, 0, 0), (None, 5, 5), (9000, 1, 1)]
    new = [(1, 1, None), (2, 1, None), (3, 0, 0), (None, 5, 5), (None, 5, 5), (9000, 1, 1)]
    changes = row_changes(spark.createDataFrame(old, kind), spark.createDataFrame(new, kind), "id")
    assert _rows(repeated(changes, 1)) == Counter(new) - Counter(old)
    assert _rows(repeated(changes, -1)) == Counter(old) - Counter(new)


def test_only_rows_of_differing_ranges_are_shuffled(spark):
    old = spark.createDataFrame([(i, i) for i in range(20_000)], "id long, a int")
    changes = row_changes(old, old.withColumn("a", (F.col("id") == 5).cast("int") + F.col("a")), "id")
    assert "BroadcastHashJoin" in changes._jdf.queryExecution().sparkPlan().toString()
    assert changes.count() == 2


def test_the_code_sets_are_sources():
    assert set(CODE_SETS) <= {source for sources in refresh.STAR_SOURCES.values() for source in sources}
