"""Expected-result SQL (DuckDB dialect) stating what several jobs return.

``decoded_events.sql`` decodes the message table into an ``events`` view (and
its area lookups); each ``<job>.sql`` adds the job's own common table
expressions (lines starting with ``,``) and ends with one ``SELECT``.  A job's
file may name other jobs it builds on in a first line ``-- needs: a, b``;
their final ``SELECT`` becomes a view of that name.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(__file__)


def _read(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def _split(name: str) -> tuple[list[str], str, str]:
    lines = _read(name).splitlines()
    needs: list[str] = []
    if lines and lines[0].startswith("-- needs:"):
        needs = [n.strip() for n in lines[0][len("-- needs:"):].split(",") if n.strip()]
    last = max(i for i, line in enumerate(lines) if line.startswith("SELECT"))
    body = [line for line in lines[:last] if not line.startswith("--")]
    return needs, "\n".join(body), "\n".join(lines[last:])


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql") and f != "decoded_events.sql")


def expected_sql(name: str) -> str:
    """Complete DuckDB query for job ``name`` over the input tables."""
    head = "\n".join(line for line in _read("decoded_events").splitlines() if not line.startswith("--"))
    parts = ["WITH " + head]
    seen: set[str] = set()

    def add(dep: str) -> None:
        if dep in seen:
            return
        seen.add(dep)
        needs, prelude, final = _split(dep)
        for n in needs:
            add(n)
        parts.append(prelude)
        parts.append(f", {dep} AS (\n{final}\n)")

    needs, prelude, final = _split(name)
    for n in needs:
        add(n)
    parts.append(prelude)
    parts.append(final)
    return "\n".join(parts)
