"""A daily refresh that writes only the tables whose source has changed.

A ledger in the lake says what each stored table was made from: a checksum of
the source rows, or the checksums of the tables that it reads. Tables to write
are first entered without one, so a refresh that was stopped writes them again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from retailstar.operators.changes import range_checksums, rows_and_checksum
from retailstar.operators.star import STAR_SOURCES
from retailstar.plans import layers
from retailstar.sources.lake import CONSOLIDATION, LANDING, NORMALIZATION, Lake
from retailstar.sources.tables import CODE_SETS

_LEDGER = "entry long, layer string, table_name string, made_from string, row_count long"


class Ledger:
    """What the stored tables of a lake were made from, and their rows."""

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark, self.path = spark, f"{lake.root.rstrip('/')}/_ledger"
        try:
            rows = spark.read.schema(_LEDGER).parquet(self.path).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []
        self.entries = max((row.entry for row in rows), default=-1) + 1
        self.last = {(row.layer, row.table_name): row for row in sorted(rows, key=lambda row: row.entry)}

    def enter(self, layer: str, tables: Mapping[str, tuple[str | None, int | None]]) -> None:
        rows = [(self.entries, layer, name, *made) for name, made in tables.items()]
        frame = self.spark.createDataFrame(rows, _LEDGER).coalesce(1)
        frame.write.mode("append").parquet(self.path)
        self.entries += 1
        self.last |= {(row.layer, row.table_name): row for row in frame.collect()}

    def made_from(self, layer: str, name: str) -> str | None:
        """What a table was made from; None if it was never written, or not to the end."""
        return self.last[layer, name].made_from if (layer, name) in self.last else None

    def update(self, layer: str, made_from: Mapping[str, str | None], write: Callable[[list[str]], Mapping[str, int]]) -> list[tuple]:
        """Write the tables that were made from something else; (layer, table_name, rewritten, row_count) of all.

        None in ``made_from`` stands for what is known only once ``write`` has entered it there.
        """
        changed = [name for name, source in made_from.items() if source is None or self.made_from(layer, name) != source]
        if changed:
            self.enter(layer, {name: (None, None) for name in changed})
            counts = write(changed)
            self.enter(layer, {name: (made_from[name], counts[name]) for name in changed})
        return [(layer, name, name in changed, self.last[layer, name].row_count) for name in made_from]


def _checksums(source: Mapping[str, DataFrame], names: Iterable[str]) -> dict[str, str]:
    """A checksum of each table that ignores the order of its rows."""
    sums = [range_checksums(source[name], F.lit(name)) for name in names]
    found = {row.key_range: f"{row.rows} {row.checksum}" for row in reduce(DataFrame.unionByName, sums).collect()} if sums else {}
    return {name: found.get(name, "0") for name in names}


def _land(source: Mapping[str, DataFrame], lake: Lake, names: list[str], landed: dict[str, str | None]) -> dict[str, int]:
    """Land tables; those without a checksum in ``landed`` get it from the rows as they are written."""
    sums = {name: Observation() for name in names if landed[name] is None}
    watched = {name: source[name].observe(seen, *rows_and_checksum(source[name])) for name, seen in sums.items()}
    counts = layers.land({**source, **watched}, lake, names)
    landed |= {name: f"{seen.get['rows']} {seen.get['checksum']}" if counts[name] else "0" for name, seen in sums.items()}
    return counts


def refresh_changed(spark: SparkSession, source: Mapping[str, DataFrame], lake: Lake, rules=None, variant: str = "") -> DataFrame:
    """Land, normalize and consolidate ``source``, but write only what has changed since the last refresh.

    One row per stored table: layer, table_name, rewritten and row_count.
    ``variant`` names the rules, so that other rules count as a change.
    """
    ledger = Ledger(spark, lake)
    # A table that has to be landed anyway is not read before that.
    landed = dict.fromkeys(source) | _checksums(source, [name for name in source if ledger.made_from(LANDING, name) is not None])
    rows = ledger.update(LANDING, landed, lambda names: _land(source, lake, names, landed))
    normalized = {name: f"{checksum} {variant}" for name, checksum in landed.items()}
    reads = {name: {"ref_code" if s in CODE_SETS else s for s in sources} for name, sources in STAR_SOURCES.items()}
    star = {name: "; ".join(normalized[s] for s in sorted(sources)) for name, sources in reads.items()}
    rows += ledger.update(NORMALIZATION, normalized, lambda names: layers.normalize(spark, lake, rules, only=names))
    rows += ledger.update(CONSOLIDATION, star, lambda names: layers.consolidate(spark, lake, only=names))
    return spark.createDataFrame(rows, "layer string, table_name string, rewritten boolean, row_count long")
