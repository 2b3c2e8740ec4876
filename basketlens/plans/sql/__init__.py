"""What the queries return, stated as plainly as possible in DuckDB's SQL. The tests compare both.

A statement reads views that are named after the input tables. Its ``-- uses:`` line lists the other
statements that it reads as tables.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """The named statement, ready to run."""
    return prepend_dependencies(_read_sql_file(name))


def prepend_dependencies(text: str) -> str:
    """Put all statements that the text uses, directly or not, in front of it."""
    steps = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_read_sql_file(name)})"
        for name in _resolve_dependencies(text)
    )
    return f"WITH {steps}\nSELECT * FROM (\n{text})" if steps else text


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text()


def _resolve_dependencies(text: str) -> list[str]:
    direct = [
        name
        for line in re.findall(r"^-- uses: (.+)$", text, re.MULTILINE)
        for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            step
            for name in direct
            for step in [*_resolve_dependencies(_read_sql_file(name)), name]
        )
    )
