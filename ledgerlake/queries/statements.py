"""Load the DuckDB SQL statements stored alongside the queries.

Statements read each source extract through a view of the same name. Dependencies on other statements are declared
at the top of the file as `-- uses: name, name as alias`. An alias can shadow an extract's view to override its data.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load the named statement, recursively prepending its dependencies as common table expressions."""
    lines = (
        _find_sql_files()[name].read_text(encoding="utf-8").splitlines(keepends=True)
    )
    dependencies = [
        entry.split()
        for line in lines
        if line.startswith(_USES_DIRECTIVE)
        for entry in line.removeprefix(_USES_DIRECTIVE).split(",")
    ]
    body = "".join(line for line in lines if not line.startswith(_USES_DIRECTIVE))
    if not dependencies:
        return body
    ctes = ",\n".join(
        f"{tokens[-1]} AS (\n{load_statement(tokens[0])})" for tokens in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"
