"""The retail store tables and how to open them.

A source database has ten tables. Five small code lists (state, zone,
marital_status, department, product_group) are kept together in ``ref_code``,
told apart by ``code_set``. Or it has fourteen: each code list is a table of its
own, and customers and suppliers are in ``customer`` and ``supplier`` instead of
``shopper`` and ``provider``. Operators use the names of the ten;
``from_separate_lists`` gives the fourteen those names.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The ten source tables, in dependency order (parents first).
SOURCE_TABLES = (
    "ref_code",
    "city",
    "district",
    "branch",
    "provider",
    "product",
    "shopper",
    "employee",
    "sale",
    "sale_item",
)

# The code lists stored in ref_code, by their code_set value.
CODE_SETS = ("state", "zone", "marital_status", "department", "product_group")

# Other names for tables in a database of fourteen.
SEPARATE_NAMES = {"provider": "supplier", "shopper": "customer"}
SEPARATE_TABLES = (*CODE_SETS, *(SEPARATE_NAMES.get(t, t) for t in SOURCE_TABLES if t != "ref_code"))


class Tables(Mapping):
    """Lazily opened tables, looked up by name.

    ``folder`` holds one Parquet table per name; ``pattern`` says how a name maps
    to its path, ``{root}/{name}.parquet`` for a table folder and
    ``{root}/{name}`` for a lake layer. Frames can also be given directly.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        pattern: str = "{root}/{name}.parquet",
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        self.pattern = pattern
        self._given: dict[str, DataFrame] = dict(frames or {})
        self._frames = dict(self._given)

    def path(self, name: str) -> str:
        if self.folder is None:
            raise KeyError(name)
        return self.pattern.format(root=self.folder, name=name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def _names(self) -> list[str]:
        names = list(SOURCE_TABLES) if self.folder is not None else []
        return names + [n for n in self._frames if n not in names]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names())

    def __len__(self) -> int:
        return len(self._names())

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy where the given names are bound to other frames."""
        return Tables(self.spark, self.folder, self.pattern, {**self._given, **frames})

    def reopened(self) -> "Tables":
        """A copy that reads its tables anew, with the files they have by then."""
        return self.with_frames()

    def code_list(self, code_set: str) -> DataFrame:
        """One code list of ref_code as a table (id, name)."""
        ref = self["ref_code"]
        return ref.where(F.col("code_set") == F.lit(code_set)).select("id", "name")


def from_separate_lists(tables: Tables) -> Tables:
    """The fourteen tables of ``SEPARATE_TABLES`` under the names of the ten."""
    lists = [
        tables[code_set].select(F.lit(code_set).alias("code_set"), "id", F.col("name").cast("string").alias("name"))
        for code_set in CODE_SETS
    ]
    renamed = {name: tables[other] for name, other in SEPARATE_NAMES.items()}
    return tables.with_frames(ref_code=reduce(DataFrame.unionByName, lists), **renamed)


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open a folder holding ``<table>.parquet`` for each source table."""
    return Tables(spark, folder)
