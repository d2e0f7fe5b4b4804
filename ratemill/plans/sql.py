"""DuckDB reference SQL that defines each named query's expected result independently of Spark.

Each `.sql` file contains one SELECT over the datasets, which must be registered as views under
their own names. A `-- uses: a, b AS c` directive declares dependencies on other files, which are
prepended as common table expressions (CTEs). An alias overrides that name for subsequent files.
"""

import re
from pathlib import Path

_FOLDER = Path(__file__).parent


def load_statement(name: str) -> str:
    """Load the named SQL file as a complete statement, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _include(name, name, ctes)
    cte_sql = ",\n".join(f"{alias} AS (\n{body})" for alias, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _include(name: str, alias: str, ctes: dict[str, str]) -> None:
    if alias in ctes:
        return
    (sql_file,) = _FOLDER.glob(f"*/{name}.sql")
    body = sql_file.read_text(encoding="utf-8")
    for directive in re.findall(r"^-- uses: (.+)$", body, re.MULTILINE):
        for dependency in directive.split(", "):
            dependency_name, _, dependency_alias = dependency.partition(" AS ")
            _include(dependency_name, dependency_alias or dependency_name, ctes)
    ctes[alias] = re.sub(r"^-- uses: .+\n", "", body, flags=re.MULTILINE)
