"""Reference implementations of each job in plain DuckDB SQL over the input tables.

The statements are written for clarity rather than speed and share no logic with the Spark code,
so tests can compare the two. A file may declare dependencies in a ``-- uses:`` line and then
query them like tables. Files under ``parts`` are used only as dependencies.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parents[2]
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SUBQUERY_PATTERN = re.compile(r"\{(\w+)\}")


class SqlStatements:
    """Registry of the ``.sql`` files in this package and ``extra_folders``, keyed by file stem."""

    def __init__(self, *extra_folders: Path) -> None:
        folders = (_PACKAGE_DIR, *extra_folders)
        self._files = {
            file.stem: file for folder in folders for file in folder.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def query(self, name: str) -> str:
        """Build a self-contained query for ``name``, with all its dependencies as CTEs.

        An ``{other}`` placeholder expands to that full query as a subquery, so it reads any input
        table that the enclosing file has redefined.
        """
        dependencies, pending = {}, [name]
        while pending:
            cte_name = pending.pop()
            uses_match = _USES_PATTERN.search(self._text(cte_name))
            dependencies[cte_name] = (
                uses_match.group(1).split(", ") if uses_match else []
            )
            pending += [
                dep for dep in dependencies[cte_name] if dep not in dependencies
            ]
        ctes = ",\n".join(
            f"{cte_name} AS MATERIALIZED (\n{_SUBQUERY_PATTERN.sub(self._expand, self._text(cte_name))})"
            for cte_name in TopologicalSorter(dependencies).static_order()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _text(self, name: str) -> str:
        return self._files[name].read_text(encoding="utf-8")

    def _expand(self, match: re.Match) -> str:
        return (
            f"({self.query(match.group(1))})"
            if match.group(1) in self
            else match.group(0)
        )
