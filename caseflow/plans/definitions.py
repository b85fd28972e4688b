"""Reference SQL definitions of job outputs, in DuckDB's dialect, for validating results on small datasets.

Each file in ``sql/`` is one statement over the input tables, written for clarity and using a different approach from the
Spark code. An optional first line, ``-- uses: a, b``, lists the definitions it depends on.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_USES_PATTERN = re.compile(r"\A\s*-- uses: (.+)\n")


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions, both job-specific and shared."""
    return {path.stem for path in _SQL_DIR.glob("*.sql")}


def load_definition(name: str) -> str:
    """Load the named definition as a self-contained SQL statement."""
    return inline_dependencies(_read(name))


def inline_dependencies(statement: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions (CTEs)."""
    cte_bodies: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> str:
        header = _USES_PATTERN.match(sql)
        for name in header[1].split(", ") if header else ():
            if name not in cte_bodies:
                cte_bodies[name] = resolve_dependencies(_read(name))
        return _USES_PATTERN.sub("", sql)

    body = resolve_dependencies(statement)
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in cte_bodies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if cte_bodies else body


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
