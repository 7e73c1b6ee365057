"""DuckDB-dialect SQL stating what several jobs return, used to check them.

Each ``NAME.sql`` file computes the result of the job of the same name over
views ``ratings``, ``movies`` and ``rating_uploads``.
"""

from __future__ import annotations

from importlib import resources


def load_sql() -> dict[str, str]:
    """Every bundled statement, keyed by job name."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
