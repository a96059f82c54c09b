"""DuckDB SQL reference implementations used to test the Spark queries.

The statements in ``sql/`` favour readability over scalability and share no code with the Spark
queries. A statement can reference another as a table, by its file name, and can call ``haversine_km``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_HAVERSINE_CALL_PATTERN = re.compile(
    r"haversine_km\(([\w.]+), ([\w.]+), ([\w.]+), ([\w.]+)\)"
)
_HAVERSINE_SQL_TEMPLATE = (
    r"(CASE WHEN \1 + \2 + \3 + \4 IS NOT NULL THEN 2 * 6371 * asin(least(1, sqrt(abs("
    r"pow(sin(radians(\3 - \1) / 2), 2) + cos(radians(\1)) * cos(radians(\3)) * pow(sin(radians(\4 - \2) / 2), 2)"
    r")))) END)"
)


def list_specification_names() -> set[str]:
    """Return the names of the available SQL specifications."""
    return {
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    }


def build_specification_sql(name: str) -> str:
    """Build a self-contained SQL query over views named after the source tables."""
    statements: dict[str, str] = {}
    _collect_statements(name, list_specification_names(), statements)
    ctes = ",\n".join(
        f"{table} AS (\n{statement})" for table, statement in statements.items()
    )
    return _HAVERSINE_CALL_PATTERN.sub(
        _HAVERSINE_SQL_TEMPLATE, f"WITH {ctes}\nSELECT * FROM {name}"
    )


def _collect_statements(
    name: str, specification_names: set[str], statements: dict[str, str]
) -> None:
    """Recursively add a statement and its dependencies to ``statements`` in topological order."""
    statement = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    for table in _TABLE_REFERENCE_PATTERN.findall(statement):
        if table in specification_names and table not in statements:
            _collect_statements(table, specification_names, statements)
    statements[name] = statement
