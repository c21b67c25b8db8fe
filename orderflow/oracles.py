"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state from the flat
tables.  Each lives in a ``.sql`` file beside the operator module that computes it,
named for the job; the tests compare every job with its SQL."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL over views named like the tables."""
    out = {}
    for path in sorted(_HERE.glob("operators/*.sql")):
        out[path.stem] = path.read_text(encoding="utf-8")
    return out


ORACLE_SQL = reference_sql()
