"""Discovery of the predefined queries and the DuckDB reference SQL used to cross-check them."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "dashboard",
    "messages",
    "loading",
    "exports",
    "operations",
    "climate",
    "live",
    "learning",
)

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by name and ordered by area."""
    modules = [import_module(f"{__package__}.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql() -> dict[str, str]:
    """Return a complete DuckDB statement over the data directory's tables for each query with a ``.sql`` file.

    A ``-- uses: a, b`` line declares dependencies on other files, which become common table expressions.
    """
    sql_by_name = {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for area in AREAS
        for entry in resources.files(f"{__package__}.{area}").iterdir()
        if entry.name.endswith(".sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            direct_dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for direct_dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                dep
                for direct_dep in direct_deps
                for dep in (*resolve_dependencies(direct_dep), direct_dep)
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{dep} AS (\n{sql_by_name[dep]})" for dep in resolve_dependencies(name)
        )
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{sql_by_name[name]})"
            if ctes
            else sql_by_name[name]
        )

    return {
        name: build_statement(name) for name in named_queries() if name in sql_by_name
    }
