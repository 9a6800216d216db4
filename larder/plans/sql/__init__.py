"""DuckDB SQL stating what some queries return, used to test the Spark jobs.

Each ``<name>.sql`` file is the body of one query. Files starting with ``_`` hold common
table expressions shared by several bodies (``-- needs: _x`` on a body's first lines pulls
them in). Views named like the source tables must exist in the DuckDB connection.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def _needs(body: str) -> list[str]:
    out = []
    for line in body.splitlines():
        if line.startswith("-- needs:"):
            out += [x.strip() for x in line[len("-- needs:"):].split(",") if x.strip()]
    return out


def _first_statement_word(body: str) -> str:
    for line in body.splitlines():
        s = line.strip()
        if s and not s.startswith("--"):
            return s.split()[0].upper()
    return ""


def oracle(name: str) -> str:
    """Full SQL of ``name``: shared expressions it needs, then its body."""
    body = (_DIR / f"{name}.sql").read_text()
    parts = [(_DIR / f"{n}.sql").read_text().strip().rstrip(",") for n in _needs(body)]
    if not parts:
        return body
    joiner = "\n" if _first_statement_word(body) == "SELECT" else ",\n"
    return "WITH " + ",\n".join(parts) + joiner + body


def partial(name: str) -> bool:
    """True when the SQL leaves out columns of the query (``-- columns: natural``), such as hashed ids."""
    return "-- columns: natural" in (_DIR / f"{name}.sql").read_text()


def oracle_queries(complete_only: bool = False) -> dict[str, str]:
    names = [p.stem for p in sorted(_DIR.glob("*.sql")) if not p.stem.startswith("_")]
    return {n: oracle(n) for n in names if not (complete_only and partial(n))}
