"""Reference SQL for queries whose result SQL can state, one ``<query>.sql`` file each.

The files sit beside the job modules and are written for DuckDB over the same tables,
registered as views under their table names. Tests run them and compare with the jobs.
"""

from __future__ import annotations

from pathlib import Path

_DIRS = (Path(__file__).parent, Path(__file__).parent.parent / "streaming")


def reference_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every query with reference SQL."""
    out: dict[str, str] = {}
    for d in _DIRS:
        for f in sorted(d.glob("*.sql")):
            out[f.stem] = f.read_text()
    return out
