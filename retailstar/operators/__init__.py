"""DataFrame operators: joins, the star schema, reports, quality checks and mining."""

from importlib import resources


def sql_statement(name: str) -> str:
    """The plain-SQL statement of what the operator ``name`` computes.

    The statements are written for DuckDB over the source tables registered as
    views under their own names; tests compare each operator with its
    statement on a second engine.
    """
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def sql_statement_names() -> list[str]:
    """Names of the operators that have a SQL statement."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
