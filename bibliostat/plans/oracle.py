"""Reference SQL for the reports, written for DuckDB over the same tables.

Each ``sql/NAME.sql`` file states, in plain relational SQL over the views
``responses``, ``works_store`` and ``response_files``, what the report of the
same name returns. They are an independent formulation used to check the
Spark plans, not an execution path.
"""

from __future__ import annotations

from importlib import resources


def sql_texts() -> dict[str, str]:
    """Report name -> SQL text, for every report that has a SQL statement."""
    folder = resources.files(__package__).joinpath("sql")
    return {
        entry.name[:-4]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
