"""Plain-SQL statements of what the jobs compute, for cross-checking them.

Each ``<name>.sql`` file states one job's result in portable SQL over the
feed tables (``leagues``, ``season_files``, ``match_results``,
``legacy_lines``). A first-line comment ``-- uses: a, b`` names other
statements it reads as views; ``statement_sql`` inlines them as common table
expressions so the result is one self-contained statement.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        line = line.strip()
        if line.startswith("-- uses:"):
            return [n.strip() for n in line[len("-- uses:"):].split(",") if n.strip()]
    return []


def available() -> list[str]:
    """Names of all statements."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def statement_sql(name: str) -> str:
    """One self-contained statement for ``name``, dependencies inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_read(n)):
            if dep not in order:
                visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    deps = order[:-1]
    body = _read(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_read(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
