"""Recoding a code column into labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gender labels used by the store's reports.
FEMININE = "Feminino"
MASCULINE = "Masculino"

# Two presets for the gender recode.
# "as_written": the long-standing production rule. Exactly 'F' becomes
#   'Masculino'; every other value, NULL included, becomes 'Feminino'.
# "corrected": exactly 'F' becomes 'Feminino', exactly 'M' 'Masculino', and
#   anything else is unknown (NULL). Recommended for real data.
GENDER_PRESETS = {
    "as_written": ({"F": MASCULINE}, FEMININE),
    "corrected": ({"F": FEMININE, "M": MASCULINE}, None),
}


def recode(column: Column | str, mapping: Mapping[str, str], default: str | None) -> Column:
    """Map exact values to labels; anything else, NULL included, gets ``default``.

    Matching is exact and case-sensitive. A NULL input never equals a key, so it
    falls through to the default.
    """
    col = F.col(column) if isinstance(column, str) else column
    out = None
    for code, label in mapping.items():
        cond = col == F.lit(code)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    fallback = F.lit(default).cast("string")
    return fallback if out is None else out.otherwise(fallback)


def recode_gender(column: Column | str, preset: str = "as_written") -> Column:
    """The gender recode under one of ``GENDER_PRESETS``."""
    mapping, default = GENDER_PRESETS[preset]
    return recode(column, mapping, default)
