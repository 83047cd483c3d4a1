"""Keeps a stored star up to date with daily snapshots of the source.

The star's tables are stored in parts, by ranges of their first column. A
snapshot is compared with the one that the star was last brought up to; the
changes are joined to those of the star, and only the parts that they touch are
written again.

A log says how far a refresh came. New parts are first written beside the star,
then logged, then put in place. After a stop the next refresh puts logged parts
in place again, so the star is always that of one snapshot or the next.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.operators.changes import CHANGE, joined_changes, repeated, row_changes
from retailstar.operators.star import REQUIRED_COLUMNS, STAR_SOURCES, STAR_TABLES, star_builders
from retailstar.session import scratch_path
from retailstar.sources.parquet import stored_layer, write_layer
from retailstar.sources.tables import CODE_SETS, Tables

PART = "part"
PART_KEYS = 1 << 20
_LOG = "step long, snapshot string, in_place boolean"
_CHANGED = "table_name string, part long, has_rows boolean"
# The key of each source of the fact, and the fact's column with its values.
_FACT_KEYS = {"sale": ("id", "sale_key"), "sale_item": ("id_sale", "sale_key"), "product": ("id", "product_key")}


def _log(spark: SparkSession, star: str) -> list:
    """The steps of all refreshes, oldest first."""
    try:
        rows = spark.read.schema(_LOG).parquet(f"{star}/_refreshes").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    return sorted(rows, key=lambda row: row.step)


def _log_step(spark: SparkSession, star: str, snapshot: str, in_place: bool) -> None:
    row = (len(_log(spark, star)), snapshot, in_place)
    spark.createDataFrame([row], _LOG).coalesce(1).write.mode("append").parquet(f"{star}/_refreshes")


def _snapshot(spark: SparkSession, folder: str) -> Tables:
    """The columns of a snapshot's tables that the star is made of."""
    tables = Tables(spark, folder, pattern="{root}/{name}")
    return Tables(spark, frames={name: tables[name].select(*columns) for name, columns in REQUIRED_COLUMNS.items()})


def _in_parts(df: DataFrame) -> DataFrame:
    return df.withColumn(PART, F.expr(f"coalesce(floor(`{df.columns[0]}` / {PART_KEYS}), -1)"))


def _stored_parts(spark: SparkSession, star: str, name: str) -> DataFrame:
    builders = star_builders(gender_preset=None)
    kind = _in_parts(builders[name](_snapshot(spark, _log(spark, star)[-1].snapshot))).schema
    return spark.read.schema(kind).parquet(f"{star}/{name}")


def read_star_table(spark: SparkSession, star: str, name: str) -> DataFrame:
    """A table of the star in the folder ``star``, without its part numbers."""
    return _stored_parts(spark, star, name).drop(PART)


def build_star(spark: SparkSession, star: str, snapshot: str) -> None:
    """Store the star of the normalized tables in the folder ``snapshot``, in place of any that is in ``star``."""
    tables = _snapshot(spark, snapshot)
    for name, build in star_builders(gender_preset=None).items():
        write_layer(_in_parts(build(tables)).hint("rebalance", PART), f"{star}/{name}", partition_by=[PART], gathered=True)
    _log_step(spark, star, snapshot, True)


def _source_changes(old: Tables, new: Tables) -> dict[str, DataFrame]:
    """The signed changes of each source of the star that has any, stored; code lists apart."""
    changes = {}
    for name in REQUIRED_COLUMNS:
        key = "id_sale" if name == "sale_item" else "id"
        found = stored_layer(row_changes(old[name], new[name], key), scratch_path(new.spark, f"changed-{name}"))
        lists = {code_set: found.where(F.col("code_set") == code_set) for code_set in CODE_SETS} if name == "ref_code" else {name: found}
        changes |= {source: rows for source, rows in lists.items() if not rows.isEmpty()}
    return changes


def _apart(fact: DataFrame, sources: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The fact rows whose sale, line and product are as before, and the others, which may have to go."""
    marked, touched = fact, F.lit(False)
    for source, (key, column) in _FACT_KEYS.items():
        if source in sources:
            ids = sources[source].where(F.col(CHANGE) < 0).select(F.col(key).alias(f"__{source}")).where(F.col(f"__{source}").isNotNull()).distinct()
            ids = stored_layer(ids, scratch_path(fact.sparkSession, f"removed-{source}"))  # few ids are joined without a shuffle
            marked = marked.join(ids, F.col(column) == F.col(f"__{source}"), "left")
            touched = touched | F.col(f"__{source}").isNotNull()
    return marked.where(~touched).select(*fact.columns), marked.where(touched).select(*fact.columns)


def _write_changed(spark: SparkSession, star: str, changes: dict[str, DataFrame], sources: dict[str, DataFrame]) -> None:
    """Write the parts of the star that ``changes`` touch, as they are afterwards, to ``_changed`` beside it."""
    written = []
    for name, rows in changes.items():
        rows = _in_parts(rows.select(*[c for c in rows.columns if c != CHANGE], CHANGE))
        touched = {row[PART] for row in rows.select(PART).distinct().collect()}  # one for each million keys
        before = _stored_parts(spark, star, name).where(F.col(PART).isin(touched))
        kept, other = _apart(before, sources) if name == "fact_sale" else (before.limit(0), before)
        # A part's rows meet in one task, which then writes them.
        signed = other.withColumn(CHANGE, F.lit(1).cast("long")).unionByName(rows).repartition(PART)
        after = repeated(signed.groupBy(*before.columns).agg(F.sum(CHANGE).alias(CHANGE)), 1)
        write_layer(kept.unionByName(after), f"{star}/_changed/{name}", partition_by=[PART], gathered=True)
        left = spark.read.schema(before.schema).parquet(f"{star}/_changed/{name}").select(PART).distinct().collect()
        written += [(name, part, part in {row[PART] for row in left}) for part in touched]
    spark.createDataFrame(written, _CHANGED).coalesce(1).write.mode("overwrite").parquet(f"{star}/_changed/parts")


def _put_in_place(spark: SparkSession, star: str) -> None:
    """Replace parts of the star by those in ``_changed``; doing it again changes nothing."""
    parts = spark.read.schema(_CHANGED).parquet(f"{star}/_changed/parts").collect()
    for name in {row.table_name for row in parts}:
        stored = _stored_parts(spark, star, name)
        write_layer(
            spark.read.schema(stored.schema).parquet(f"{star}/_changed/{name}"), f"{star}/{name}",
            partition_by=[PART], replace_partitions=True, gathered=True,
        )
        for row in parts:
            if row.table_name == name and not row.has_rows:
                stored.drop(PART).limit(0).write.mode("overwrite").parquet(f"{star}/{name}/{PART}={row.part}")


def update_star(spark: SparkSession, star: str, snapshot: str) -> DataFrame:
    """Bring the star up to date with the normalized tables in the folder ``snapshot``.

    One row per star table: table_name, row_count, rows_added and rows_removed.
    A row found m times before and n times afterwards counts as n - m rows added
    or m - n removed. The snapshot must stay where it is until the next refresh,
    which compares with it.
    """
    last = _log(spark, star)[-1]
    if not last.in_place:
        _put_in_place(spark, star)
        _log_step(spark, star, last.snapshot, True)
    old, new = _snapshot(spark, last.snapshot), _snapshot(spark, snapshot)
    sources, changes = _source_changes(old, new), {}
    for name, build in star_builders(gender_preset=None).items():
        found = joined_changes(build, STAR_SOURCES[name], old, new, sources)
        if found is not None:
            changes[name] = stored_layer(found, scratch_path(spark, f"changed-{name}"))
    if changes:
        _write_changed(spark, star, changes, sources)
        _log_step(spark, star, snapshot, False)
        _put_in_place(spark, star)
    _log_step(spark, star, snapshot, True)
    return _accounts(spark, star, STAR_TABLES, changes)


def _accounts(spark: SparkSession, star: str, names: Iterable[str], changes: dict[str, DataFrame]) -> DataFrame:
    rows = []
    for name in names:
        added, removed = 0, 0
        if name in changes:
            change = F.col(CHANGE)
            added, removed = changes[name].agg(
                F.coalesce(F.sum(F.greatest(change, F.lit(0))), F.lit(0)), F.coalesce(-F.sum(F.least(change, F.lit(0))), F.lit(0))
            ).first()
        rows.append((name, read_star_table(spark, star, name).count(), added, removed))
    return spark.createDataFrame(rows, "table_name string, row_count long, rows_added long, rows_removed long")
