"""Reference implementations of the jobs in plain DuckDB SQL.

The ``.sql`` files are stored next to the jobs and assume the default settings. They favour readability over
scalability, so that the tests can verify each job's output against them. A file's first line may declare the
relations it depends on::

    -- uses: runs=month_start_runs, run_cards

Each dependency is another file or a source table; ``name=other`` aliases ``other`` as ``name``. If several
files declare the same relation, the outermost file's binding takes precedence.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def exists(name: str) -> bool:
    return name in _files()


def build_statement(name: str) -> str:
    """Build a self-contained query for the file ``name`` that reads from views named after the source tables."""
    resolved_targets: dict[str, str] = {}
    ctes: dict[str, str] = {}

    def add_cte(relation: str, source_name: str) -> None:
        sql = (
            _files()[source_name].read_text(encoding="utf-8")
            if exists(source_name)
            else f"SELECT * FROM {source_name}\n"
        )
        dependencies = (
            sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            if sql.startswith(_USES_DIRECTIVE)
            else []
        )
        bindings = [dependency.strip().partition("=") for dependency in dependencies]
        for alias, _, target in bindings:
            resolved_targets.setdefault(alias, target or alias)
        for alias, _, _ in bindings:
            if alias not in ctes:
                add_cte(alias, resolved_targets[alias])
        ctes[relation] = sql

    add_cte(name, name)
    cte_sql = ",\n".join(f"{relation} AS (\n{sql})" for relation, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
