"""Reference SQL queries that define each job's expected output, for DuckDB over views named after the tables.

The queries favour obvious correctness over performance and assume the default policy. Each is stored
in ``<job>.sql`` next to the job's module, and can include another as a subquery with ``{{name}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_plain_sql(name: str) -> bool:
    return name in _FILES


def load_plain_sql(name: str) -> str:
    """Load the named query, recursively expanding ``{{name}}`` placeholders into subqueries."""
    sql = _FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_plain_sql(match[1])})", sql
    )
