"""Spark jobs, organized by domain.

In each package the job functions take DataFrames or stored tables. Its ``queries`` module binds them to an
input folder as functions of ``(spark, folder)``. Queries that write data also take a ``warehouse``, which
defaults to a temporary one. Where a query can be expressed in plain SQL, ``sql/<query>.sql`` holds a reference
implementation, and the tests compare the two results.
"""

import inspect
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

# Default value of a query's ``now`` parameter.
REPORT_TIME = datetime(2025, 4, 1)


def expected_sql(query: Callable) -> str | None:
    """Return the reference DuckDB SQL for a query's result at ``REPORT_TIME``, or None if it has none."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
