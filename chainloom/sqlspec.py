"""Reference SQL implementations of the queries, which the tests run in DuckDB.

Each is stored next to its query's code as ``sql/<name>.sql`` and favors clarity over performance,
using self-joins and recursion that would not scale. The raw tables must be registered as views. A
``-- uses: a, b as c`` directive declares the other statements it depends on as tables; here ``b``
is substituted for ``c`` wherever ``c`` is referenced.
"""

import re
from collections.abc import Mapping
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.*)\n", re.MULTILINE)

STATEMENT_NAMES = frozenset(_SQL_FILES)


def build_statement(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Build the SQL for ``name`` with its dependencies as CTEs.

    ``overrides`` adds or replaces statements by name.
    """
    ctes: dict[str, str] = {}

    def add_cte(statement_name: str, alias: str = "") -> None:
        if (alias or statement_name) in ctes:
            return
        sql = (overrides or {}).get(statement_name) or _SQL_FILES[
            statement_name
        ].read_text()
        for directive in _USES_PATTERN.findall(sql):
            for dependency in directive.split(", "):
                add_cte(*dependency.split(" as "))
        ctes[alias or statement_name] = _USES_PATTERN.sub("", sql)

    add_cte(name)
    clauses = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql}\n)" for alias, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"
