"""The layer jobs: landing export, normalization, consolidation, and the full refresh.

    source tables ──land──> landing/<t>.csv ──normalize──> normalization/<t>
                  ──consolidate──> consolidation/{fact_sale, dim_*}

Every write replaces the previous copy of its table, so a stopped run is
repaired by running it again. Normalization always reads the landing layer,
never its own output, so the gender recode is never applied twice. Tables are
processed by a few concurrent Spark jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from retailstar.functions.recode import FEMININE, MASCULINE
from retailstar.operators.normalize import apply_rules, check_columns, default_rules
from retailstar.operators.quality import orphan_sale_items
from retailstar.operators.star import REQUIRED_COLUMNS, REQUIRED_SEPARATE_COLUMNS, STAR_TABLES, star_builders
from retailstar.session import scratch_path
from retailstar.sources.csv import LANDING as LANDING_DIALECT
from retailstar.sources.csv import CsvDialect, header_columns, read_csv, write_csv
from retailstar.sources.discovery import landed_tables
from retailstar.sources.lake import CONSOLIDATION, LANDING, NORMALIZATION, Lake
from retailstar.sources.parquet import write_layer
from retailstar.sources.tables import SOURCE_TABLES, Tables, from_separate_lists, open_tables

_PARALLEL_TABLES = 4


def counted_write(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Run ``write`` on ``df`` and return the number of rows it wrote.

    The count is observed during the write itself, with no second pass.
    ``write`` must not add a global sort: sort ``df`` before passing it.
    """
    obs = Observation()
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def _counts_frame(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    rows = sorted(counts.items())
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def _each_table(names: Iterable[str], job: Callable[[str], int]) -> dict[str, int]:
    names = list(names)
    with ThreadPoolExecutor(max_workers=_PARALLEL_TABLES) as pool:
        return dict(zip(names, pool.map(job, names)))


def land(
    source: Mapping[str, DataFrame],
    lake: Lake,
    tables: Iterable[str] = SOURCE_TABLES,
    dialect: CsvDialect = LANDING_DIALECT,
) -> dict[str, int]:
    """Snapshot each source table, all rows and columns, to ``landing/<table>.csv``.

    ``source`` maps names to frames: JDBC reads split across tasks in
    production (``retailstar.sources.jdbc.read_table``), or any other tables.
    Returns the rows written per table.
    """
    def one(name: str) -> int:
        return counted_write(source[name], lambda d: write_csv(d, lake.table(LANDING, name), dialect))

    return _each_table(tables, one)


def normalize(
    spark: SparkSession,
    lake: Lake,
    rules=None,
    required: Mapping[str, Iterable[str]] = REQUIRED_COLUMNS | REQUIRED_SEPARATE_COLUMNS,
    dialect: CsvDialect = LANDING_DIALECT,
    schemas: Mapping[str, object] | None = None,
    only: Iterable[str] | None = None,
) -> dict[str, int]:
    """Convert every landed table to typed Parquet at ``normalization/<table>``.

    Tables are discovered under the landing folder. Every table's header is
    checked for the columns the star reads before anything is written; a
    table that lacks them stops the job with an error naming it. Column types
    are inferred from the text, which reads each file twice; a table given a
    schema in ``schemas`` is read once with it. ``only`` names the tables to
    convert. Returns the rows written per table.
    """
    rules = default_rules() if rules is None else rules
    landing = lake.layer(LANDING)
    names = landed_tables(spark, landing) if only is None else list(only)
    headers = {n: header_columns(spark, lake.table(LANDING, n), dialect) for n in names}
    check_columns(headers, {t: c for t, c in required.items() if t in headers})

    schemas = dict(schemas or {})

    def one(name: str) -> int:
        landed = read_csv(spark, lake.table(LANDING, name), dialect, schema=schemas.get(name))
        df = apply_rules(name, landed, rules)
        return counted_write(df, lambda d: write_layer(d, lake.table(NORMALIZATION, name)))

    return _each_table(names, one)


def normalize_tables(source: Mapping[str, DataFrame], lake: Lake, rules=None) -> dict[str, int]:
    """Normalize tables that are already typed (no CSV step): apply the rules and store them."""
    rules = default_rules() if rules is None else rules

    def one(name: str) -> int:
        df = apply_rules(name, source[name], rules)
        return counted_write(df, lambda d: write_layer(d, lake.table(NORMALIZATION, name)))

    return _each_table(list(source), one)


def layer_tables(spark: SparkSession, lake: Lake, layer: str) -> Tables:
    """The tables of one layer, by name."""
    return Tables(spark, lake.layer(layer), pattern="{root}/{name}")


def _columns_if_present(tables: Tables, name: str) -> list[str]:
    """A layer table's columns, or none when the table was never written."""
    try:
        return tables[name].columns
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


# Table of sale lines the fact drops, stored next to it.
QUARANTINE_TABLE = "orphan_sale_items"


def consolidate(
    spark: SparkSession,
    lake: Lake,
    sort: bool = False,
    quarantine: bool = True,
    separate_lists: bool = False,
    only: Iterable[str] = STAR_TABLES,
) -> dict[str, int]:
    """Build the fact and four dimensions, or ``only`` some of them, from the normalization layer.

    With ``separate_lists`` the layer holds the fourteen tables of a database
    that keeps each code list in its own table. The shopper gender is already recoded there, so the customer dimension
    keeps it as stored. With ``sort`` each table is globally sorted by its key
    before writing. With ``quarantine`` the sale lines whose sale or product
    is missing are also stored, with the reason, as ``orphan_sale_items``
    next to the fact. Returns the rows written per star table.
    """
    tables = layer_tables(spark, lake, NORMALIZATION)
    required = REQUIRED_SEPARATE_COLUMNS if separate_lists else REQUIRED_COLUMNS
    check_columns({t: _columns_if_present(tables, t) for t in required}, required)
    if separate_lists:
        tables = from_separate_lists(tables)
    builders = star_builders(gender_preset=None)

    def one(name: str) -> int:
        df = builders[name](tables)
        if sort:
            # Sort before observing: the range sort samples its input in a
            # separate pass, which would count observed rows twice.
            df = df.orderBy(df.columns[0])
        return counted_write(df, lambda d: write_layer(d, lake.table(CONSOLIDATION, name)))

    counts = _each_table(only, one)
    if quarantine and "fact_sale" in counts:
        orphans = orphan_sale_items(tables)
        write_layer(orphans, lake.table(CONSOLIDATION, QUARANTINE_TABLE))
    return counts


def refresh(
    spark: SparkSession, lake_root: str, rules=None, sort: bool = False, schemas: Mapping[str, object] | None = None,
    separate_lists: bool = False,
) -> dict[str, int]:
    """Landed CSV files to the finished star in one run: normalize, then consolidate."""
    lake = Lake(lake_root)
    normalize(spark, lake, rules, schemas=schemas)
    return consolidate(spark, lake, sort=sort, separate_lists=separate_lists)


def gender_accounts(lake: Lake, spark: SparkSession, names: Mapping[str, Iterable[str]]) -> DataFrame:
    """Rows and recoded genders of stored tables, given by layer: layer, table_name, row_count, feminino, masculino, unknown.

    The last three are NULL for a table without a gender column.
    """
    def one(layer: str, name: str) -> DataFrame:
        stored = spark.read.parquet(lake.table(layer, name))
        gender = F.col("gender")
        counted = (
            [F.count_if(gender == FEMININE), F.count_if(gender == MASCULINE), F.count_if(gender.isNull())]
            if "gender" in stored.columns else [F.lit(None).cast("bigint")] * 3
        )
        counts = [c.alias(a) for c, a in zip(counted, ("feminino", "masculino", "unknown"))]
        return stored.agg(F.count(F.lit(1)).alias("row_count"), *counts).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "*"
        )

    return reduce(DataFrame.unionByName, [one(layer, name) for layer, tables in names.items() for name in tables])


# Jobs over a folder of source tables. Each writes a fresh lake under the
# session's shared folder and returns one row per table with its row count.


def landing_snapshot_export(spark: SparkSession, root: str) -> DataFrame:
    """Export every source table to a fresh landing layer as ';' CSV."""
    lake = Lake(scratch_path(spark, "lake"))
    return _counts_frame(spark, land(open_tables(spark, root), lake))


def normalization_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Land the source tables as CSV, then normalize every landed table to Parquet."""
    lake = Lake(scratch_path(spark, "lake"))
    land(open_tables(spark, root), lake)
    return _counts_frame(spark, normalize(spark, lake))


def consolidation_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Normalize the source tables, then build and store the five star tables."""
    lake = Lake(scratch_path(spark, "lake"))
    normalize_tables(open_tables(spark, root), lake)
    return _counts_frame(spark, consolidate(spark, lake))


def csv_to_star_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Land the source tables as CSV, then run the full refresh to the star schema."""
    lake = Lake(scratch_path(spark, "lake"))
    land(open_tables(spark, root), lake)
    return _counts_frame(spark, refresh(spark, lake.root))
