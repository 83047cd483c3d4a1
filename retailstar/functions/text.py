"""Text normalization for matching customer records.

Spark has no NFKC normalization or full Unicode case folding built in, so these
steps run in Python over Arrow batches. The batch functions are built inside
each call so that they travel to the executors by value and need no copy of
this package there.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def match_name(name: Column | str) -> Column:
    """A name as compared for matching: Unicode NFKC, case-folded, white space collapsed."""

    @pandas_udf("string")
    def normalize(names):
        import unicodedata

        def one(value):
            folded = unicodedata.normalize("NFKC", value).casefold()
            return " ".join(folded.split())

        return names.map(one, na_action="ignore")

    return normalize(F.col(name) if isinstance(name, str) else name)


def casefold(value: Column | str) -> Column:
    """Full Unicode case folding (``ß`` matches ``ss``), unlike ``lower``."""

    @pandas_udf("string")
    def fold(values):
        return values.map(str.casefold, na_action="ignore")

    return fold(F.col(value) if isinstance(value, str) else value)
