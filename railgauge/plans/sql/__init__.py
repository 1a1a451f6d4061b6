"""DuckDB SQL reference implementations of the named queries, used for comparison in tests.

These statements favor clear correctness over performance. A file may reference another file's
result as a table, declaring its dependencies on the first line as ``-- uses: query_a, query_b``.
"""

from __future__ import annotations

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def _collect_dependencies(sql: str, ctes: dict[str, str]) -> None:
    first_line = sql.partition("\n")[0]
    if first_line.startswith(_USES_DIRECTIVE):
        for name in first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split():
            if name not in ctes:
                _collect_dependencies(_read_sql(name), ctes)
                ctes[name] = _read_sql(name)


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def inline_dependencies(sql: str) -> str:
    """Inline a statement's dependencies as CTEs so that it requires only the input tables."""
    ctes: dict[str, str] = {}
    _collect_dependencies(sql, ctes)
    ctes["answer"] = sql
    clauses = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM answer"


def load_statement(name: str) -> str:
    """Load ``NAME.sql`` as a standalone statement with its dependencies inlined."""
    return inline_dependencies(_read_sql(name))
