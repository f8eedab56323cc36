"""Reference SQL definitions of the jobs, written in DuckDB's dialect against the input tables.

The queries favour readability over scalability, and the tests compare each job with its reference query. Each query is
stored in the `sql` directory of its job's package. A `-- uses: a, b as c` directive includes other queries as CTEs,
optionally under an alias.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_definition(name: str) -> bool:
    return name in _load_statements()


def definition(name: str) -> str:
    """Return the named query with its dependencies. A name with no definition is treated as an input table."""
    return (
        prepend_dependencies(name, _load_statements()[name])
        if has_definition(name)
        else f"SELECT * FROM {name}"
    )


def prepend_dependencies(name: str, statement: str) -> str:
    """Build a self-contained query by prepending the statement's dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str, sql: str) -> None:
        for directive in _USES_PATTERN.findall(sql):
            for dependency in directive.split(", "):
                source, _, alias = dependency.partition(" as ")
                if alias:
                    ctes.setdefault(alias, definition(source))
                else:
                    add_cte(source, _load_statements()[source])
        ctes.setdefault(cte_name, sql)

    add_cte(name, statement)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
