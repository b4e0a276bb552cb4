"""Reference SQL, in the DuckDB dialect, for the queries whose result SQL can state.

Each statement lives in ``sql/<query>.sql`` beside the jobs and reads the
exported tables by name.  A statement whose first line is
``-- uses: <query>`` reads that query's result as a named relation.
"""

from __future__ import annotations

import os

_FOLDER = os.path.join(os.path.dirname(__file__), "sql")


def _load(name: str) -> str:
    with open(os.path.join(_FOLDER, f"{name}.sql"), encoding="utf-8") as f:
        text = f.read().strip()
    first = text.splitlines()[0]
    if first.startswith("-- uses:"):
        used = [u.strip() for u in first[len("-- uses:"):].split(",")]
        body = "\n".join(text.splitlines()[1:])
        ctes = ", ".join(f"{u} AS ({_load(u)})" for u in used)
        return f"WITH {ctes}\n{body}"
    return text


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over the tables registered under their names."""
    names = sorted(f[:-4] for f in os.listdir(_FOLDER) if f.endswith(".sql"))
    return {name: _load(name) for name in names}
