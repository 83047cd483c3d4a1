"""CSV dialect, discovery and Parquet layer behaviour on small made-up files."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from retailstar.sources.csv import CsvDialect, read_csv, write_csv
from retailstar.sources.discovery import discover, landed_tables, with_table_names
from retailstar.sources.parquet import read_in_file_order, write_layer


def test_round_trip_keeps_every_value(spark, tmp_path):
    rows = [
        (1, " padded ", "x;y", 1.5, dt.datetime(2025, 1, 2, 3, 4, 5, 123456)),
        (2, "", 'say "hi"', None, None),
        (3, None, "line\nbreak", -0.25, dt.datetime(2026, 12, 31, 23, 59, 59, 999999)),
        (4, "ação ñ ü", "\\N", 0.0, dt.datetime(2025, 6, 1)),
        (4, "ação ñ ü", "\\N", 0.0, dt.datetime(2025, 6, 1)),
    ]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, x double, t timestamp")
    path = str(tmp_path / "t.csv")
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv(spark, path, schema=df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_inference(spark, tmp_path):
    path = tmp_path / "types.csv"
    path.write_text(
        "a;b;c;d;e;f\n1;3000000000;10.50;10,50;00123;\n2;1;1.0;x;7;\n", encoding="utf-8"
    )
    df = read_csv(spark, str(path))
    assert [t for _, t in df.dtypes] == ["int", "bigint", "double", "string", "int", "string"]
    assert df.where(F.col("a") == 1).first().e == 123


def test_exporter_dialect_with_commas_and_crlf(spark, tmp_path):
    path = tmp_path / "comma.csv"
    path.write_bytes(b'id,name\r\n1,"a ""quoted"" name"\r\n2,"two\nlines"\r\n')
    df = read_csv(spark, str(path), CsvDialect(sep=","), schema="id int, name string")
    assert sorted(df.collect()) == [(1, 'a "quoted" name'), (2, "two\nlines")]


def test_ragged_and_header_only(spark, tmp_path):
    ragged = tmp_path / "ragged.csv"
    ragged.write_text("a;b;c\n1;2\n3;4;5;6\n", encoding="utf-8")
    rows = sorted(read_csv(spark, str(ragged), schema="a int, b int, c int").collect(), key=repr)
    assert rows == sorted([(1, 2, None), (3, 4, 5)], key=repr)
    empty = tmp_path / "empty.csv"
    empty.write_text("a;b\n", encoding="utf-8")
    df = read_csv(spark, str(empty))
    assert df.count() == 0 and df.dtypes == [("a", "string"), ("b", "string")]


def test_discovery(spark, tmp_path):
    root = tmp_path / "landing"
    (root / "sub").mkdir(parents=True)
    (root / "c.csv").mkdir()
    (root / "a.csv").write_text("x\n1\n")
    (root / "sub" / "b.csv").write_text("x\n1\n")
    (root / "c.csv" / "part-0.csv").write_text("x\n1\n")
    (root / "c.csv" / "part-1.csv").write_text("x\n2\n")
    (root / "notes.txt").write_text("not a table\n")
    assert landed_tables(spark, str(root)) == ["a", "c", "sub/b"]
    assert landed_tables(spark, str(root), recursive=False) == ["a", "c"]
    assert discover(spark, str(root)).where(F.col("table_name") == "c").count() == 2


def test_table_name_from_path(spark):
    paths = ["shopper.csv", "sub/b.csv", "sale.csv/part-00000.csv", "notes.txt", "x.csv.bak", "A.CSV", ".csv", "a.csv.csv"]
    df = with_table_names(spark.createDataFrame([(p,) for p in paths], "path string"))
    assert dict(df.collect()) == {
        "shopper.csv": "shopper", "sub/b.csv": "sub/b", "sale.csv/part-00000.csv": "sale",
        "notes.txt": None, "x.csv.bak": None, "A.CSV": None, ".csv": None, "a.csv.csv": "a.csv",
    }


def test_overwrite_keeps_only_new_rows_and_refuses_own_input(spark, tmp_path):
    path = str(tmp_path / "t")
    write_layer(spark.range(5), path)
    write_layer(spark.range(2), path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 1]
    with pytest.raises(ValueError):
        write_layer(spark.read.parquet(path).where("id > 0"), path)
    assert spark.read.parquet(path).count() == 2


def test_sorted_write_positions(spark, tmp_path):
    keys = [5, 3, 3, 9, 1, 7, 7, 7, 2]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(3)
    path = str(tmp_path / "sorted")
    write_layer(df, path, sort_by=["k"])
    got = sorted((r.position, r.k) for r in read_in_file_order(spark, path).collect())
    assert got == list(enumerate(sorted(keys), start=1))


def test_partition_replace(spark, tmp_path):
    path = str(tmp_path / "by_day")
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "v int, day string")
    write_layer(df, path, partition_by=["day"], replace_partitions=True)
    write_layer(df.where("day = 'b'"), path, partition_by=["day"], replace_partitions=True)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "a"), (2, "a"), (3, "b")]


def test_landing_twice_leaves_one_exact_copy(spark, data_dir, tmp_path):
    from retailstar.plans.layers import land
    from retailstar.sources.lake import LANDING, Lake
    from retailstar.sources.tables import open_tables

    tables = open_tables(spark, f"{data_dir}/odd")
    lake = Lake(str(tmp_path / "lake"))
    names = ("shopper", "sale", "product")
    for _ in range(2):
        counts = land(tables, lake, names)
    for name in names:
        source = tables[name]
        back = read_csv(spark, lake.table(LANDING, name), schema=source.schema)
        assert counts[name] == source.count()
        assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0


def test_gathered_partitions_are_written_without_a_sort(spark, tmp_path, monkeypatch):
    """A task that sorts its rows by partition holds them all."""
    spark.sql(f"CREATE TABLE like_written (id LONG, part LONG) USING parquet PARTITIONED BY (part) LOCATION '{tmp_path}/table'")
    plans, write = [], DataFrameWriter.parquet

    def planned(writer, path):
        plans.append(spark.sql("EXPLAIN INSERT INTO like_written SELECT id, id % 20 FROM range(100)").first()[0])
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", planned)
    rows = spark.range(100).withColumn("part", F.col("id") % 20).coalesce(1)
    for gathered in (False, True):
        write_layer(rows, f"{tmp_path}/{gathered}", partition_by=["part"], gathered=gathered)
        assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/{gathered}").collect())) == [(i, i % 20) for i in range(100)]
    assert ["Sort" in plan for plan in plans] == [True, False]
    spark.sql("DROP TABLE like_written")
