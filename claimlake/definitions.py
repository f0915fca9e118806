"""Reference DuckDB queries that define each job's expected output from the raw tables.

The queries live in the `sql` folder next to each job and favour clarity over speed. Tests compare
job output against them. A file may reference another by name, as if it were a table.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path


class SqlDefinitions:
    """Registry of the SQL files in this package and in any additional folders."""

    def __init__(self, *folders: Path):
        self._texts = {
            file.stem: file.read_text(encoding="utf-8")
            for folder in (Path(__file__).parent, *folders)
            for file in folder.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def _inputs(self, name: str) -> list[str]:
        tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", self._texts[name])
        return [table for table in tables if table in self]

    def query(self, name: str) -> str:
        """Build a self-contained query that includes all its dependencies as CTEs."""
        dependencies, pending = {}, [name]
        while pending:
            cte_name = pending.pop()
            dependencies[cte_name] = self._inputs(cte_name)
            pending += dependencies[cte_name]
        cte_names = TopologicalSorter(dependencies).static_order()
        ctes = ",\n".join(
            f"{cte_name} AS (\n{self._texts[cte_name]})" for cte_name in cte_names
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"
