"""Reference implementations of the queries in plain DuckDB SQL.

These definitions deliberately ignore scalability: they sort whole stores and compare all pairs.
That makes them easy to audit, and the tests check the Spark plans against them. A definition reads
the input tables as views of the same name and lists its dependencies in a `-- uses:` line.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def names() -> list[str]:
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the named definition, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{_read_sql_file(step)})" for step in _steps(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _steps(name: str) -> list[str]:
    deps = " ".join(
        re.findall(r"^-- uses: (.*)$", _read_sql_file(name), re.MULTILINE)
    ).split()
    return list(dict.fromkeys([*(step for dep in deps for step in _steps(dep)), name]))
