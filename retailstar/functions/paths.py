"""Table names from landed file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text before the first '.csv' that ends a path segment (followed by '/' or
# the end of the path). 'sale.csv/part-0.csv' gives 'sale', 'sub/b.csv' 'sub/b'.
_TABLE_NAME = r"^(.*?)\.csv(?:/|$)"


def table_name_from_path(relative_path: Column | str) -> Column:
    """Table name of a path relative to the landing root, NULL when none applies."""
    p = F.col(relative_path) if isinstance(relative_path, str) else relative_path
    name = F.regexp_extract(p, _TABLE_NAME, 1)
    return F.when(p.rlike(_TABLE_NAME) & (name != F.lit("")), name)
