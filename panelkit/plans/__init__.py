"""The analyses, as functions from input DataFrames to a result DataFrame.

Each module groups the analyses of one subject.  A ``.sql`` file beside a module, named
after the analysis, states the same result in DuckDB SQL over the raw feeds registered as
views under their table names; the tests compare the two.  :func:`reference_sql` reads
one and fills in its ``{{parameter}}`` placeholders.
"""

from __future__ import annotations

import datetime as dt
import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def _literal(value) -> str:
    if isinstance(value, dt.datetime):
        return f"TIMESTAMPTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    if isinstance(value, (list, tuple)):
        if value and all(isinstance(v, (list, tuple)) for v in value):
            return ", ".join(_literal(v) for v in value)
        return "(" + ", ".join(_literal(v) for v in value) + ")"
    return str(value)


def sql_names() -> list[str]:
    """Names of the analyses that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str, **params) -> str:
    """The reference SQL of analysis ``name`` with its placeholders filled in.

    A flat list renders as ``(a, b)`` for ``IN``; a list of tuples as ``(a, b), (c, d)`` for
    ``VALUES``.
    """
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")

    def fill(match: re.Match) -> str:
        return _literal(params[match.group(1)])

    return _PLACEHOLDER.sub(fill, text)
