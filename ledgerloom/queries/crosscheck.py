"""DuckDB SQL reference implementations of the queries, used to validate the Spark jobs.

Each file in ``sql/`` contains one SELECT and may reference another file by name as if it were a table.
``${name}`` inlines a file so that it resolves tables against the CTEs that the enclosing query overrides.
This lets a single ledger definition be reused for patched rules and scanned files.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_CTE_PATTERN = re.compile(r"\b(\w+) AS \(")
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def build_crosscheck_sql(
    name: str, defined_tables: frozenset[str] = frozenset()
) -> str:
    """Compile the named SQL file into a single statement over the staged tables and ``defined_tables``."""
    dependencies: list[str] = []
    _add_dependencies(name, defined_tables, dependencies)
    ctes = ",\n".join(
        f"{table} AS (\n{_expand_includes(table, defined_tables)})"
        for table in dependencies
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_expand_includes(name, defined_tables)})"
        if dependencies
        else _expand_includes(name, defined_tables)
    )


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _add_dependencies(
    name: str, defined_tables: frozenset[str], dependencies: list[str]
) -> None:
    for table in _TABLE_REF_PATTERN.findall(_read_sql_file(name)):
        if (
            table not in defined_tables
            and table not in dependencies
            and (_SQL_DIR / f"{table}.sql").exists()
        ):
            _add_dependencies(table, defined_tables, dependencies)
            dependencies.append(table)


def _expand_includes(name: str, defined_tables: frozenset[str]) -> str:
    sql = _read_sql_file(name)
    tables_in_scope = defined_tables.union(_CTE_PATTERN.findall(sql))
    return _INCLUDE_PATTERN.sub(
        lambda match: "\n" + build_crosscheck_sql(match[1], tables_in_scope), sql
    )
