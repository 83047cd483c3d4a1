"""Per-table cleaning rules applied while normalizing landed tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame

from retailstar.functions.recode import recode_gender

Rule = Callable[[DataFrame], DataFrame]

# Tables whose gender column is recoded during normalization (exact names).
GENDER_TABLES = ("shopper", "customer", "employee")


def gender_rule(preset: str = "as_written") -> Rule:
    """Recode the ``gender`` column in place with a preset."""
    return lambda df: df.withColumn("gender", recode_gender("gender", preset))


def default_rules(preset: str = "as_written") -> dict[str, list[Rule]]:
    """The normalization rules: the gender recode for customers and employees."""
    return {name: [gender_rule(preset)] for name in GENDER_TABLES}


def apply_rules(table: str, df: DataFrame, rules: Mapping[str, Iterable[Rule]]) -> DataFrame:
    """Apply the rules registered for ``table`` (exact, case-sensitive name); others pass."""
    for rule in rules.get(table, ()):
        df = df.transform(rule)
    return df


class MissingColumnsError(ValueError):
    """Raised when input tables lack columns a job reads."""

    def __init__(self, missing: Mapping[str, list[str]]):
        self.missing = dict(missing)
        detail = "; ".join(f"{t}: {', '.join(cols)}" for t, cols in sorted(self.missing.items()))
        super().__init__(f"tables lack required columns: {detail}")


def missing_columns(
    columns_by_table: Mapping[str, Iterable[str]], required: Mapping[str, Iterable[str]]
) -> dict[str, list[str]]:
    """For each table with gaps, its missing required columns in ascending order.

    Names match exactly, case and spaces included; extra columns are allowed.
    A required table that is absent altogether lacks all its columns.
    """
    out = {}
    for table, needed in required.items():
        have = set(columns_by_table.get(table, ()))
        gaps = sorted(c for c in needed if c not in have)
        if gaps:
            out[table] = gaps
    return out


def check_columns(
    columns_by_table: Mapping[str, Iterable[str]], required: Mapping[str, Iterable[str]]
) -> None:
    """Stop with an error naming each table and its missing columns."""
    gaps = missing_columns(columns_by_table, required)
    if gaps:
        raise MissingColumnsError(gaps)
