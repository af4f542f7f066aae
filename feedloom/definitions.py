"""Reference SQL that defines each query's expected result, for DuckDB over the same tables.

Each SQL file is named after its query and stored in the ``sql`` directory next to the query's
module. The jobs never run it; it documents them, and the tests compare the two results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def sql_for(query: Callable) -> str | None:
    """Return the query's SQL with the shared ``terms.sql`` prepended, or None if it has no SQL."""
    sql_path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    if not sql_path.is_file():
        return None
    shared_sql = Path(__file__).with_name("terms.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{sql_path.read_text(encoding='utf-8')})"
