"""DuckDB SQL that states the result of queries with a fully determined output.

Each statement is a ``<query>.sql`` file beside the operator that computes it, reading the source
tables as views named after them. Shared building blocks are ``<name>.cte.sql`` files holding one
SELECT each; a statement whose first line is ``-- with: a, b`` gets those blocks (and theirs)
prepended as common table expressions. Tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).resolve().parent.parent
_WITH = re.compile(r"^--\s*with:\s*(.+)$", re.MULTILINE)


def _sources() -> tuple[dict[str, str], dict[str, str]]:
    ctes, stmts = {}, {}
    for p in sorted(_ROOT.rglob("*.sql")):
        if p.name.endswith(".cte.sql"):
            ctes[p.name[: -len(".cte.sql")]] = p.read_text()
        else:
            stmts[p.stem] = p.read_text()
    return ctes, stmts


def _deps(text: str) -> list[str]:
    m = _WITH.search(text)
    return [d.strip() for d in m.group(1).split(",")] if m else []


def _expand(text: str, ctes: dict[str, str]) -> str:
    order: list[str] = []

    def visit(name: str) -> None:
        if name in order:
            return
        for d in _deps(ctes[name]):
            visit(d)
        order.append(name)

    for d in _deps(text):
        visit(d)
    if not order:
        return text
    blocks = ",\n".join(f"{n} AS (\n{_strip(ctes[n])}\n)" for n in order)
    body = _strip(text)
    if re.match(r"(?is)^with\s", body):
        return f"WITH {blocks},\n{body[4:].lstrip()}"
    return f"WITH {blocks}\n{body}"


def _strip(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def oracle_queries() -> dict[str, str]:
    """Query name to runnable SQL text."""
    ctes, stmts = _sources()
    return {name: _expand(text, ctes) for name, text in stmts.items()}
