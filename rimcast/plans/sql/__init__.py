"""DuckDB SQL reference implementations that the tests compare query results against.

Each file is named after its result. A first line of ``-- uses: a, b`` declares dependencies on
other files, which are included as CTEs with the same names.
"""

from __future__ import annotations

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of the available SQL queries."""
    filenames = (path.name for path in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    match = re.match(r"-- uses: (.+)", _read_sql_file(name))
    upstream = (
        [cte for dep in match[1].split(", ") for cte in _resolve_dependencies(dep)]
        if match
        else []
    )
    return list(dict.fromkeys([*upstream, name]))


def build_query(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_sql_file(cte)})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
