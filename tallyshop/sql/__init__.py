"""Reference SQL, in DuckDB's dialect, for the jobs whose result SQL can state.

Each ``<job>.sql`` file computes what the job of the same name returns, over
the dataset's tables registered as views under their own names. Tests run
both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
