"""Reference SQL definitions of the jobs, in DuckDB's dialect.

The ``.sql`` files next to the jobs are written for clarity, not for scale, and the tests compare
each job against its file. Within a file, ``$name`` expands to ``name.sql`` as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources
from importlib.resources.abc import Traversable

_PACKAGES = ("hectoscope.plans", "hectoscope.streaming")


def has_sql_definition(name: str) -> bool:
    """Return whether ``name.sql`` exists. Models, estimates and file listings have no SQL file."""
    return any(file.is_file() for file in _candidates(name))


def sql_definition(name: str) -> str:
    """Return the query in ``name.sql`` with its references expanded recursively."""
    for file in _candidates(name):
        if file.is_file():
            sql = file.read_text(encoding="utf-8")
            return re.sub(
                r"\$(\w+)", lambda match: f"(\n{sql_definition(match[1])})", sql
            )
    raise LookupError(f"there is no SQL definition of {name}")


def _candidates(name: str) -> list[Traversable]:
    return [resources.files(package) / "sql" / f"{name}.sql" for package in _PACKAGES]
