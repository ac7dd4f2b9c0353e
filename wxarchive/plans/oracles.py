"""DuckDB statements that state what several jobs return.

Each ``<job>.sql`` file beside the jobs computes that job's result in DuckDB over the
stored tables registered as views under their own names (``observations``,
``station_lines``, ...). The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name to DuckDB SQL, for every job that has a statement."""
    out = {}
    for entry in resources.files("wxarchive.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
